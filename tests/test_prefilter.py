"""Rows that can't be in the result are dropped before a join shuffles them."""

from platewatch.operators.prefilter import rows_likely_in
from platewatch.plans import analyses, quality
from platewatch.session import read_table


def test_keeps_all_rows_of_the_keys_and_few_others(spark):
    rows = spark.range(200_000).selectExpr("cast(id % 100000 as string) as a", "id % 3 as b")
    keys = rows.where("cast(a as int) % 10 = 0").distinct()
    likely = rows_likely_in(rows, keys, ["a", "b"])
    assert likely.columns == ["a", "b"]
    assert likely.join(keys, ["a", "b"]).count() == 20_000
    assert likely.count() < 20_200
    assert rows_likely_in(rows, keys.limit(0), ["a", "b"]).count() == 0


def test_whole_rows_pass_the_bitmap_before_their_join(spark, sf_small):
    inspections = read_table(spark, sf_small, "inspections")
    for df in (analyses.latest_grade(inspections), quality.repeated_copies(inspections)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        # Spark would move a semi-join below the bitmap, to where all rows still are.
        assert "key_bits" in plan and "LeftSemi" not in plan

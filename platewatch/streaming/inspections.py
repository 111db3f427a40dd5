"""Streaming jobs over inspection rows arriving in any order, late rows included.

No watermark is set: a row recorded years after its inspection still counts
in its own month or day, so state is kept for every group.  That state is
small for the counting job (borough x code x month).

Latest grades cannot be kept by a plain streaming aggregate (a later graded
day *replaces* rows), so ``LatestGradeStream`` keeps its state in tables it
updates from ``foreachBatch``:

* ``candidates`` holds, per restaurant, the gradable rows that may still be
  on its latest graded day: rows on or after the latest issued-grade day seen
  so far.  Older rows can never come back and are dropped.
* ``counts`` holds the (code, borough) row counts of the current latest rows.

Both are partitioned by a hash bucket of ``camis``; each micro-batch writes new
versions of the buckets its rows touch and publishes them in one step, so a stop
in between loses nothing.
Every candidate row carries the id of the batch that brought it; a batch
replayed after a failure first drops its own earlier rows, so replays never
double rows.  The checkpoint records which input files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.functions import is_issued_grade, is_real_inspection, month_start
from platewatch.operators import rank_by_count
from platewatch.operators.prefilter import rows_likely_in
from platewatch.plans.analyses import gradable_rows
from platewatch.schema import INSPECTION_SCHEMA, SOURCE_COLUMNS
from platewatch.sources.tables import TableStore

DEFAULT_BUCKETS = 64


def read_inspection_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Inspection rows from a Parquet table at ``path``: one file, or a folder to which files are added."""
    reader = spark.readStream.schema(INSPECTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_violation_counts(stream: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Keep violation-row counts per (borough, code, month) current; return the final counts.

    A stateful streaming aggregate in complete mode; each micro-batch
    replaces the small result table, which makes a replayed batch harmless.
    """
    counts = (stream.where(is_real_inspection("inspection_date"))
              .groupBy("boro", "violation_code", month_start("inspection_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    query = (counts.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(publish)
             .trigger(availableNow=True)
             .start())
    _run_to_end(query)
    return stream.sparkSession.read.parquet(output_path)


class LatestGradeStream:
    """Latest-grade rows and top codes per borough, maintained from a row stream."""

    CANDIDATES = "candidates"
    COUNTS = "counts"

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.store = TableStore(spark, root, partition_column="bucket")
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("camis"), F.lit(self.buckets)).cast("int")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of inspection rows into the state tables."""
        rows = (gradable_rows(batch)
                .withColumn("bucket", self._bucket())
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .select("bucket", "batch_id", *SOURCE_COLUMNS))
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        merged = rows
        if self.store.exists(self.CANDIDATES):
            kept = self.store.read_all(self.CANDIDATES, touched).where(F.col("batch_id") != F.lit(batch_id))
            merged = kept.select(*rows.columns).unionByName(rows)
        self.store.write_dated(self.CANDIDATES, self._open_rows(merged))
        fresh = self.store.read_all(self.CANDIDATES, touched)
        counts = (self._latest_rows(fresh)
                  .groupBy("bucket", "violation_code", "boro").agg(F.count(F.lit(1)).alias("count")))
        # Buckets without any latest row are emptied in the same step.
        self.store.write_dated(self.COUNTS, counts, empty=tuple(touched))

    @staticmethod
    def _open_rows(rows: DataFrame) -> DataFrame:
        """Rows on or after their restaurant's latest graded day, or all of a restaurant without one.

        The days to keep are chosen among (restaurant, day) pairs, and rows meet them by both,
        so a busy restaurant's rows are spread over its days and never fill one task.
        """
        key = ["camis", "inspection_date"]
        graded_day = F.max(F.when(F.col("issued"), F.col("inspection_date"))).over(Window.partitionBy("camis"))
        days = (rows.groupBy(*key).agg(F.max(is_issued_grade("grade")).alias("issued"))
                .withColumn("latest_day", graded_day)
                .where(F.col("latest_day").isNull() | (F.col("inspection_date") >= F.col("latest_day")))
                .select(*key))
        return rows_likely_in(rows, days, key).join(days, on=key).select(*rows.columns)

    @staticmethod
    def _latest_rows(candidates: DataFrame) -> DataFrame:
        days = (candidates.where(is_issued_grade("grade"))
                .groupBy("camis").agg(F.max("inspection_date").alias("inspection_date")))
        return candidates.join(days, on=["camis", "inspection_date"], how="left_semi")

    def latest_grade(self) -> DataFrame:
        """Current latest-grade rows in the batch ``latest_grade`` layout."""
        rows = self._latest_rows(self.store.read_all(self.CANDIDATES))
        return rows.select(*SOURCE_COLUMNS,
                           F.year("inspection_date").cast("int").alias("inspection_year"),
                           F.month("inspection_date").cast("int").alias("inspection_month"))

    def top_violations_per_boro(self, k: int = 5) -> DataFrame:
        """Current top ``k`` codes per borough from the per-bucket counts."""
        totals = (self.store.read_all(self.COUNTS)
                  .groupBy("violation_code", "boro").agg(F.sum("count").cast("bigint").alias("count")))
        return rank_by_count(totals, ["boro"], k=k).select("violation_code", "boro", "count", "rank")

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Consume everything available on the stream, then stop."""
        query = (stream.writeStream
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(self.apply_batch)
                 .trigger(availableNow=True)
                 .start())
        _run_to_end(query)

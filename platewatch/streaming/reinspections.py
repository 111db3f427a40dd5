"""A current list of failed initial inspections whose re-inspection is overdue, kept from the row stream.

Rows may arrive in any order and years late.  Each micro-batch is reduced to one row per
restaurant and inspection day, with the score of a failed initial inspection and whether
there was a re-inspection, and stored under its batch id.  These facts only ever grow: the
greatest value of all batches is right in any order, however often a row arrives, and a
batch that is replayed after a stop replaces its own rows.  Nothing has to be dropped for
lateness, and a late re-inspection takes its inspection off the list.

The list follows from the facts and the latest day that any restaurant was inspected on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.operators import inspection_days
from platewatch.schema import INITIAL_INSPECTION_TYPES, MAX_INITIAL_SCORE, RE_INSPECTION_TYPES
from platewatch.sources.tables import TableStore

# Batches after which their facts are merged into one partition.
MERGED_BATCHES = 50
MERGED = -1


def overdue(facts: DataFrame, days: int = 90) -> DataFrame:
    """(camis, initial_day, initial_score, due_day, days_overdue) from facts per (camis, day), repeats allowed.

    A failed initial inspection is overdue when no re-inspection followed it and the latest
    day of all ``facts`` lies more than ``days`` days after it.  The window sees one row per
    restaurant and day.
    """
    known = facts.groupBy("camis", "day").agg(F.max("initial_score").alias("initial_score"), F.max("reinspected").alias("reinspected"))
    later = Window.partitionBy("camis").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    present = facts.agg(F.max("day")).scalar()
    due = F.date_add("day", days)
    return (known.withColumn("followed", F.coalesce(F.max("reinspected").over(later), F.lit(False)))
            .where(F.col("initial_score").isNotNull() & ~F.col("followed") & (due < present))
            .select("camis", F.col("day").alias("initial_day"), F.col("initial_score").cast("int").alias("initial_score"),
                    due.alias("due_day"), F.datediff(present, due).alias("days_overdue")))


class ReinspectionStream:
    """Facts per restaurant and inspection day, stored as they arrive."""

    FACTS = "inspection_days"

    def __init__(self, spark: SparkSession, root: str, merged_batches: int = MERGED_BATCHES):
        self.store = TableStore(spark, root, partition_column="batch_id")
        self.merged_batches = merged_batches

    def _merge(self, batch_id: int) -> None:
        """Merge the facts of earlier batches, which can't be replayed any more."""
        done = [batch for batch in self.store.dates(self.FACTS) if MERGED < batch < batch_id]
        if len(done) >= self.merged_batches:
            merged = (self.store.read_all(self.FACTS, [MERGED, *done]).groupBy("camis", "day")
                      .agg(F.max("initial_score").alias("initial_score"), F.max("reinspected").alias("reinspected"))
                      .withColumn("batch_id", F.lit(MERGED)))
            self.store.write_dated(self.FACTS, merged, empty=tuple(done))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._merge(batch_id)
        itype = F.col("inspection_type")
        failed = itype.isin(*INITIAL_INSPECTION_TYPES) & (F.col("score") > MAX_INITIAL_SCORE)
        facts = inspection_days(batch, F.max(F.when(failed, F.col("score"))).alias("initial_score"),
                                F.max(F.coalesce(itype.isin(*RE_INSPECTION_TYPES), F.lit(False))).alias("reinspected"))
        self.store.write_dated(self.FACTS, facts.withColumn("batch_id", F.lit(batch_id).cast("int")), empty=(batch_id,))

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Consume everything available on the stream, then stop."""
        query = (stream.writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(self.apply_batch).trigger(availableNow=True).start())
        query.awaitTermination()

    def overdue(self, days: int = 90) -> DataFrame:
        """The current list."""
        return overdue(self.store.read_all(self.FACTS), days)

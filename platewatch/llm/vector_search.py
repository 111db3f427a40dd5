"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into equal segments, and each segment is summarised by its mean
and its standard deviation.  For two vectors with segments of length L the squared
distance is at least ``L * sum((mean - mean')**2 + (deviation - deviation')**2)``,
which bounds their inner product from above.  A search goes from few long segments
to many short ones, drops every vector whose bound stays below the k-th best exact
score found so far, and computes exact scores only for the survivors.

Queries and candidates are dealt to blocks of a fixed number of rows; each pair of
blocks is one task's work, and only a block's k best per query leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.session import ensure_checkpoint_dir

LEVELS = (4, 16)
BLOCK_ROWS = 8_192
# Queries whose bounds for a whole block are held at once.
QUERY_ROWS = 256


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that their inner product bounds the vectors' own.

    With ``|x|**2 = L * sum(mean**2 + deviation**2)`` the lower bound on the distance
    turns into ``x @ y <= L * sum(mean * mean' + deviation * deviation')``.  The last
    segment is filled with zeros where the length doesn't divide.
    """
    rows, size = vectors.shape
    length = -(-size // segments)
    cut = np.zeros((rows, segments * length))
    cut[:, :size] = vectors
    cut = cut.reshape(rows, segments, length)
    return np.hstack([cut.mean(axis=2), cut.std(axis=2)]) * np.sqrt(length)


def block_top_k(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                levels: tuple[int, ...] = LEVELS) -> list[tuple[int, int, float]]:
    """(query, candidate, score) of each query's k best vectors by their places; ties go to the smaller id."""
    statistics = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in levels]
    # Bounds are rounded floats, so a bound may miss its score by this much.
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0) + 1e-9
    found = []
    for row in range(len(queries)):
        if row % QUERY_ROWS == 0:
            coarse = statistics[0][0][row:row + QUERY_ROWS] @ statistics[0][1].T
        bound = coarse[row % QUERY_ROWS]
        likely = np.argpartition(-bound, min(k, len(ids) - 1))[:k]
        least = np.min(vectors[likely] @ queries[row]) if len(likely) == k else -np.inf
        alive = np.flatnonzero(bound >= least - slack[row])
        for query_level, level in statistics[1:]:
            alive = alive[level[alive] @ query_level[row] >= least - slack[row]]
        scores = vectors[alive] @ queries[row]
        found += [(row, alive[i], scores[i]) for i in np.lexsort((ids[alive], -scores))[:k]]
    return found


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", levels: tuple[int, ...] = LEVELS,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, id, score): each query's k best candidates by inner product, ranks from 1.

    Fewer rows come back where there are fewer candidates.  One candidate with the
    query's id and vector is the query's own row and left out; ties go to the smaller id.
    Vectors that are NULL or empty, or hold NULL or non-finite components, take no part,
    nor do rows without an id; vectors are compared with those of their own length.
    Repeated rows each count, as queries and as candidates; an empty table gives no rows.
    Scores are exact as long as they are whole numbers below 2**53.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(f"`{vector_col}`").cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col(f"`{id_col}`").isNotNull() & (F.size(vector) > 0) & finite)
                .select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector"), F.size(vector).alias("size")))

    def dealt(rows: DataFrame, own: str, other: str, own_blocks: int, other_blocks: int) -> DataFrame:
        """Rows in their own block, once for every block of the other side."""
        return (rows.withColumn(own, F.pmod(F.xxhash64(*rows.columns), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<bigint>"))))

    ensure_checkpoint_dir(queries.sparkSession)
    queries, candidates = usable(queries).withColumn("row", F.monotonically_increasing_id()).checkpoint(), usable(candidates)
    query_blocks, blocks = (-(-max(1, rows.count()) // block_rows) for rows in (queries, candidates))

    def search(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        columns = ["row", "query_id", "id", "own", "score"]
        if own.empty or rows.empty:
            return pd.DataFrame({name: [] for name in columns})
        vectors, others = np.stack(own["vector"]), np.stack(rows["vector"])
        keys, query_ids, ids = own["row"].to_numpy(), own["id"].to_numpy(), rows["id"].to_numpy()
        # One more than asked for, as the query's own row may be among them.
        return pd.DataFrame([(keys[q], query_ids[q], ids[c], ids[c] == query_ids[q] and np.array_equal(vectors[q], others[c]), score)
                             for q, c, score in block_top_k(vectors, ids, others, k + 1, levels)], columns=columns)

    id_type = candidates.schema["id"].dataType.simpleString()
    keys = ("size", "query_block", "block")
    partial = (dealt(queries, "query_block", "block", query_blocks, blocks).groupBy(*keys)
               .cogroup(dealt(candidates, "block", "query_block", blocks, query_blocks).groupBy(*keys))
               .applyInPandas(search, f"row long, query_id {id_type}, id {id_type}, own boolean, score double"))
    best = Window.partitionBy("row").orderBy(F.desc("score"), "id", F.desc("own"))
    found = partial.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    # The query's own row is the first of those equal to it; what follows moves up.
    owned = F.min(F.when(F.col("own"), F.col("place"))).over(Window.partitionBy("row"))
    return (found.withColumn("owned", F.coalesce(owned, F.lit(k + 2))).where(F.col("place") != F.col("owned"))
            .withColumn("rank", F.col("place") - (F.col("place") > F.col("owned")).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))

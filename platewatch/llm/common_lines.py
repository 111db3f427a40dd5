"""Removal of lines that many documents share.

Lines are normalised and hashed, each hash counted once for every document that
holds it, and lines whose count reaches the threshold are dropped everywhere;
the others are put together again in their old order.  Only hashes and positions
are shuffled and counted, with partial counts before the shuffle, so a line that
a third of all documents share is no heavier than others.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.batches import map_texts
from platewatch.session import ensure_checkpoint_dir


def line_keys(text: str, min_chars: int) -> dict[bytes, list[int]]:
    """128-bit hash of each normalised line of at least ``min_chars`` code points, with its positions.

    Normalising strips ASCII white space at both ends and lower-cases A-Z.
    """
    found: dict[bytes, list[int]] = {}
    for position, line in enumerate(text.encode().lower().split(b"\n")):
        line = line.strip()
        if len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars):
            found.setdefault(xxhash.xxh3_128_digest(line), []).append(position)
    return found


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the lines found in ``min_docs`` documents or more.

    All input columns are kept; ``text_col`` holds the remaining lines joined by
    line breaks, and ``n_lines`` (before) and ``n_dropped`` are added, replacing
    input columns of these names.  A NULL or empty text has one empty line and
    becomes the empty text.  Every row counts as a document, repeated rows too.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Rows are told apart by id and text, so that repeated ids do no harm.
    row_key = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))

    def rows(texts: list[str]) -> list[pa.Array]:
        kind = pa.list_(pa.struct([("line", pa.binary()), ("positions", pa.list_(pa.int32()))]))
        return [pa.array([[{"line": key, "positions": at} for key, at in line_keys(text, min_chars).items()]
                          for text in texts], kind)]

    keyed = docs.select(F.struct(F.col(f"`{id_col}`").alias("id"), row_key.alias("key")).alias("cut_row"),
                        F.col(f"`{text_col}`").alias("text"))
    lines = (map_texts(keyed, "cut_row", "text", "lines array<struct<line:binary,positions:array<int>>>", rows)
             .select("cut_row", F.inline("lines")).checkpoint())
    common = (lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
              .where(F.col("docs") >= min_docs).select("line"))
    cuts = (lines.join(common, "line").groupBy("cut_row")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("cut_at"))
            .select(F.col("cut_row.id").alias("cut_id"), F.col("cut_row.key").alias("cut_key"), "cut_at"))

    joined = docs.join(cuts, F.col(f"`{id_col}`").eqNullSafe(F.col("cut_id")) & (row_key == F.col("cut_key")), "left")
    text_lines = F.split(F.coalesce(text_col, F.lit("")), "\n", -1)
    # Keep the runs of lines between one dropped position and the next.
    kept = F.flatten(F.zip_with(
        F.concat(F.array(F.lit(-1)), "cut_at"), F.concat("cut_at", F.array(F.size(text_lines))),
        lambda before, after: F.slice(text_lines, before + 2, after - before - 1)))
    return joined.withColumns({
        "n_lines": F.size(text_lines).cast("long"),
        "n_dropped": F.coalesce(F.size("cut_at"), F.lit(0)).cast("long"),
        text_col: F.when(F.col("cut_at").isNull(), F.coalesce(text_col, F.lit("")))
        .otherwise(F.array_join(kept, "\n")),
    }).drop("cut_id", "cut_key", "cut_at")

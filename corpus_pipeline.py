"""From raw documents to packed training sequences, one written stage after the other.

``run(spark, source_dir)`` reads ``<source_dir>/documents.parquet`` and applies the
``STAGES`` in order.  Every stage's result is written below ``spark.checkpoint.dir``
and read again by the next, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm import common_lines, line_rules, packing, personal_data, simhash
from platewatch.session import read_table, shared_dir


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' columns, with ``n_chars`` brought up to date after a change of the text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*(F.col(f"`{name}`") for name in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the line-first quality rules, and the failing lines of the others."""
    judged = docs.withColumn("verdict", line_rules.line_verdict()).where("verdict.kept")
    return _with_text(judged.withColumn("text", F.col("verdict.text")), docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share."""
    return _with_text(common_lines.drop_common_lines(docs, min_docs=10), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the least id, NULL last, and one row of it."""
    # Rows get keys of their own, as ids may be missing or repeated; they are written so that every later read sees the same keys.
    path = f"{shared_dir(spark)}/keyed-{uuid.uuid4().hex}"
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    groups = simhash.near_duplicates(keyed.select(row.alias("row"), "text"), shingle_words=3, max_distance=2, id_col="row")
    kept = groups.where(F.col("row.row_key") == F.col("component_id.row_key")).select("row.row_key")
    return keyed.join(kept, "row_key", "left_semi").select(*(F.col(f"`{name}`") for name in docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return _with_text(personal_data.redact(docs, personal_data.find_personal_data(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut documents into sequences of a power of two of tokens, 4096 at most."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 4096)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir`` and return the packed sequences."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

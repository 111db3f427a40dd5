"""Each corpus operator applied to the tables of a source folder.

A query takes ``(spark, source_dir)`` and returns counts, spans and digests of what
its operator makes of the whole table, for checks and comparisons between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm import (byte_pieces, common_lines, license_scan, line_rules, minhash, packing, page_text, personal_data,
                            quality_ranking, simhash, source_divergence, vector_search)
from platewatch.session import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pieces.encode_texts(read_table(spark, source_dir, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best matches by inner product of every fiftieth vector, components as whole 256ths."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(
            F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double"))).alias("embedding"))
    found = vector_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)
    return found.select("query_id", F.col("rank").cast("int"), F.col("id").alias("vec_id"), F.col("score").cast("long"))


def common_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of each document, lines dropped as common to ten documents or more, and a digest of the rest."""
    kept = common_lines.drop_common_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the ids is held out from training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_ranking.train_ranking(docs, read_table(spark, source_dir, "labels").where(~held_out))
    return quality_ranking.score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the least id of its group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.find_personal_data(read_table(spark, source_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_joined_spans(fixed), 256).alias("base_sha256"),
                        _joined_spans(F.col("spans")).alias("spans"))


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases, labels and score of each document."""
    labels = F.array_union("phrase_labels", F.transform("detections", lambda d: d["label"]))
    return license_scan.scan_licenses(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"), F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"), "score")


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"), 4096)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts, the line-first verdict on each document, and a digest of its text without failing lines."""
    return (read_table(spark, source_dir, "documents").select("doc_id", line_rules.line_verdict().alias("verdict"))
            .select("doc_id", "verdict.*").withColumn("clean_sha256", F.sha2("text", 256)).drop("text"))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(read_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_divergences(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each source of a language, how far the others are from it in their word use, and its most overused terms."""
    return source_divergence.source_divergence(read_table(spark, source_dir, "documents"), min_docs=30, top_terms=50)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 percent alike, one of each group to be kept."""
    groups = minhash.near_copies(read_table(spark, source_dir, "documents"), shingle_words=2, min_percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))

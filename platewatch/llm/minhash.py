"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with HyperMinHash.

A document's sketch has one register for each of ``BUCKETS`` hash functions.  It doesn't
keep the least hash itself but how many leading zeros it has and the ``MANTISSA`` bits
after its first one, 16 bits in all.  (The hash functions see every shingle: dealing the
shingles to buckets instead would leave most buckets of a short text empty.)

Four registers next to each other make a band of 64 bits.  Two documents of similarity
0.8 differ in all 40 bands with a chance of 1 in 10^9.  Candidates that share a band are
compared by their registers, corrected for registers that agree by chance, and pairs that
may reach the threshold are confirmed on the whole sets of shingles.

Documents with equal sets are one class from the start.  Classes that share a band are
first compared with the least of them only, which joins a group of near copies of any size
with one link for each class.  After that only pairs of classes that are still apart are
compared, in blocks of bounded size, and again one link is enough to join two groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.batches import map_texts
from platewatch.operators.components import edge_components
from platewatch.session import ensure_checkpoint_dir

BUCKETS = 160
BAND = 4
MANTISSA = 10
SHINGLES_AT_ONCE = 4_096
# Shingles and registers that a task gets of a band at a time, on each side.
BLOCK = 1_000_000
PAIRS_AT_ONCE = 50_000

_DRAW = np.random.default_rng(17)
_FACTORS = _DRAW.integers(0, 2 ** 63, (BUCKETS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _DRAW.integers(0, 2 ** 64, (BUCKETS, 1), np.uint64)


def shingles(text: str, shingle_words: int) -> np.ndarray:
    """Ascending distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words than
    a shingle has one shingle, its whole sequence; a text without words has none.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(min(len(words), 1), len(words) - shingle_words + 1)
    found = np.full(n, min(len(words), shingle_words), np.uint64)
    for at in range(min(len(words), shingle_words)):
        found = (found ^ hashes[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return np.unique(found)


def registers(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and next ``MANTISSA`` bits of the least hash of every hash function, as 16-bit numbers."""
    least = np.full(BUCKETS, 2 ** 64 - 1, np.uint64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        np.minimum(least, (hashes[start:start + SHINGLES_AT_ONCE] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    # The exponent and fraction of a floating-point number are what is wanted; the cut bits keep it from being rounded up.
    bits = (least & ~np.uint64(2047)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
    zeros = np.clip(1023 + 63 - (bits >> np.uint64(MANTISSA)).astype(np.int64), 0, 63)
    return (zeros << MANTISSA | (bits & np.uint64(2 ** MANTISSA - 1)).astype(np.int64)).astype(np.uint16)


def similarity(equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from the number of equal registers and the sizes of both sets.

    Registers of different least hashes agree with a chance of
    ``a * b / (a + b)^2 / (2 * ln 2 * 2^MANTISSA)``, which is taken out.
    """
    a, b = np.asarray(size_a, float), np.asarray(size_b, float)
    chance = a * b / (a + b) ** 2 / (2 * math.log(2) * 2 ** MANTISSA)
    return (equal / BUCKETS - chance) / (1 - chance)


def _lowest_estimate(percent: int) -> float:
    """An estimate that a pair at the threshold falls short of once in a million times."""
    share = percent / 100
    return share - 5 * math.sqrt(share * (1 - share) / BUCKETS)


def sketches(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, digest, registers) of every whole text; the registers are packed into one number for each band."""
    def rows(texts: list[str]) -> list[pa.Array]:
        sets = [shingles(text, shingle_words) for text in texts]
        packed = np.concatenate([registers(s).view(np.int64) for s in sets])
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, len(packed) + 1, BUCKETS // BAND, np.int32), pa.array(packed))]

    return map_texts(docs, id_col, text_col, "n_shingles bigint, digest binary, registers array<bigint>", rows)


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).view(np.uint16).reshape(-1, BUCKETS)


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose registers let them reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = np.asarray(batch.column(2)), np.asarray(batch.column(3))
            equal = (_unpacked(batch.column(4)) == _unpacked(batch.column(5))).sum(axis=1)
            keep = pa.array(similarity(equal, size_a, size_b) >= _lowest_estimate(percent))
            yield batch.select(["a", "b"]).filter(keep)

    a, b = (classes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}")) for x in "ab")
    both = pairs.join(b, "b").join(a, "a").where(_sizes_fit(F.col("n_a"), F.col("n_b"), percent))
    return both.select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(run, "a bigint, b bigint")


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _class_sets(docs: DataFrame, classes: DataFrame, shingle_words: int) -> DataFrame:
    """(node, hashes): the whole shingle sets of ``classes``, from one text of each in ``docs`` (id, text)."""
    def hashed(texts: list[str]) -> list[pa.Array]:
        sets = [shingles(text, shingle_words).tobytes() for text in texts]
        return [pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()), pa.array(sets, pa.binary())]

    # Rows that share the id of a class but not its text have another digest.
    texts = docs.join(classes.select("least").distinct(), F.col("id").eqNullSafe(F.col("least")), "left_semi")
    return (map_texts(texts, "id", "text", "digest binary, hashes binary", hashed)
            .join(classes.select("node", "digest"), "digest").dropDuplicates(["node"]).select("node", "hashes"))


def _reaches(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two whole sets, given as ascending hashes, are at least ``percent`` percent alike."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    common = np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
    return 100 * common >= percent * (len(x) + len(y) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose whole sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_reaches(a.as_buffer(), b.as_buffer(), percent) for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (sets.select(F.col("node").alias(x), F.col("hashes").alias(f"set_{x}")) for x in "ab")
    return pairs.join(b, "b").join(a, "a").select("a", "b", "set_a", "set_b").mapInArrow(run, "a bigint, b bigint")


def _links_between(banded: DataFrame, classes: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that join the components of ``links`` wherever two classes of a band reach the threshold.

    The members of a band outside its largest component are compared with all members,
    both sides in blocks, so that no task gets a whole band.  A task confirms likely pairs
    on their whole sets, the most similar first, and passes over those that its links
    already join, so it gives fewer links than it has classes.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        joined: dict[int, int] = {}
        for frame in frames:
            # A group may go on in the next frame: keep the last one back.
            rows = pd.concat([*held, frame], ignore_index=True)
            last = rows["group"].to_numpy() == rows["group"].iloc[-1]
            held = [rows[last]]
            yield from compare(rows[~last], joined)
        if held:
            yield from compare(held[0], joined)

    def compare(rows: pd.DataFrame, joined: dict[int, int]) -> Iterator[pd.DataFrame]:
        if not len(rows):
            return

        def find(x: int) -> int:
            while x in joined:
                joined[x], x = joined.get(joined[x], joined[x]), joined[x]
            return x

        group, asks, node, root, size, band, hashes = (
            rows[c].to_numpy() for c in ("group", "asks", "node", "root", "n_shingles", "band", "hashes"))
        bands = np.stack(rows["registers"].to_numpy())
        # Within a group the members that ask stand before those that answer.
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        ends = np.r_[starts[1:], len(group)]
        place = np.repeat(np.arange(len(starts)), ends - starts)
        answers_from = starts + np.add.reduceat(asks.astype(np.int64), starts)
        query = np.flatnonzero(asks)
        count = (ends - answers_from)[place[query]]
        cuts = np.unique(np.searchsorted(np.cumsum(count), np.arange(PAIRS_AT_ONCE, count.sum(), PAIRS_AT_ONCE)))
        found = []
        for q, n in zip(np.split(query, cuts), np.split(count, cuts)):
            a = np.repeat(q, n)
            b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(answers_from[place[q]], n)
            small, large = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
            open_ = (root[a] != root[b]) & (100 * small >= percent * large)
            a, b = a[open_], b[open_]
            estimate = similarity((bands[a].view(np.uint16) == bands[b].view(np.uint16)).sum(axis=1), size[a], size[b])
            # A pair is looked at in the first band that it shares.
            likely = (estimate >= _lowest_estimate(percent)) & ((bands[a] == bands[b]).argmax(axis=1) == band[a])
            a, b, estimate = a[likely], b[likely], estimate[likely]
            for i in np.argsort(-estimate, kind="stable"):
                x, y = find(root[a[i]]), find(root[b[i]])
                if x != y and _reaches(hashes[a[i]], hashes[b[i]], percent):
                    joined[max(x, y)] = min(x, y)
                    found.append((node[a[i]], node[b[i]]))
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])

    roots = edge_components(links).withColumnRenamed("node", "moved")
    members = (banded.join(roots, F.col("node") == F.col("moved"), "left")
               .select("band", "key", "node", "weight", F.coalesce("component", "node").alias("root")))
    sizes = members.groupBy("band", "key", "root").agg(F.sum("weight").alias("weight"))
    mixed = (sizes.groupBy("band", "key").agg(F.sum("weight").alias("weight"), F.max(F.struct("weight", "root")).alias("main"))
             .where(F.col("weight") > F.col("main.weight"))
             .select("band", "key", F.col("main.root").alias("main"), F.ceil(F.col("weight") / BLOCK).alias("answer_blocks"),
                     F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK).alias("ask_blocks")))
    dealt = members.drop("weight").join(mixed, ["band", "key"])

    def copies(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("ask_blocks", "answer_blocks") if asks else ("answer_blocks", "ask_blocks")
        rows = (rows.withColumn(own, F.pmod(F.xxhash64("node"), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))))
        group = F.xxhash64("band", "key", "ask_blocks", "answer_blocks").alias("group")
        return rows.select(group, "band", F.lit(asks).alias("asks"), "node", "root")

    both = copies(dealt.where(F.col("root") != F.col("main")), True).union(copies(dealt, False))
    return (both.join(classes.select("node", "n_shingles", "registers"), "node").join(sets, "node")
            .repartition("group").sortWithinPartitions("group", F.desc("asks")).mapInPandas(run, "a bigint, b bigint"))


def near_copies(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) with the least id reachable over documents at least ``min_percent`` percent similar.

    Similarity is that of the sets of distinct word shingles, confirmed on whole sets.
    Every row of ``docs`` gives one row.  A text without words (NULL, empty, blank) is linked
    with nothing and is its own component; repeated rows fall in one component; a NULL id
    takes part but never names a component unless it is alone.  Texts of any length are read
    whole, other columns are not read, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = sketches(docs, shingle_words, "id", "text").checkpoint()
    classes = (marked.where(F.col("n_shingles") > 0).groupBy("digest")
               .agg(F.min("id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    # Classes weigh what they take in memory: their shingles and their registers.
    weight = F.col("n_shingles") + BUCKETS // BAND
    banded = classes.select("node", weight.alias("weight"), F.posexplode("registers").alias("band", "key"))
    heads = (banded.groupBy("band", "key").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("size"))
             .where(F.col("size") > 1).checkpoint())
    members = banded.join(heads, ["band", "key"]).checkpoint()
    sets = _class_sets(docs, classes.join(members.select("node").distinct(), "node"), shingle_words).checkpoint()

    stars = members.where(F.col("node") != F.col("head")).select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    links = _confirmed(_likely(stars, classes, min_percent), sets, min_percent).checkpoint()
    # A band of two classes is settled by its star.
    links = links.union(_links_between(members.where(F.col("size") > 2), classes, sets, links, min_percent))

    roots = edge_components(links).withColumnRenamed("node", "moved")
    named = (classes.join(roots, F.col("node") == F.col("moved"), "left")
             .select("digest", "least", F.coalesce("component", "node").alias("root")))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return (marked.join(named.join(least, "root").select("digest", "component_id"), "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))

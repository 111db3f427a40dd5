"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints are computed in one pass.  Equal fingerprints are merged before
anything is compared, so a group of exact copies of any size costs one row.
Different fingerprints that may be close are brought together by the bits they
share: of ``d + 1`` blocks of bits, two fingerprints at distance ``d`` agree in
at least one.  A bucket that is still too large is split again on its remaining
bits, so no task gets an unbounded bucket and no pair is lost.

Within a task fingerprints are sorted by Gray rank, where neighbours differ in
few bits.  Runs of neighbours form the nodes of a tree; a node keeps the bits
that all its members share and its parent's members don't.  A search descends
with the differences met so far and drops a whole node once they exceed the
limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.batches import map_texts
from platewatch.operators.components import edge_components
from platewatch.session import ensure_checkpoint_dir

BITS = 64
ALL_BITS = (1 << BITS) - 1
SEED = 42
MAX_BUCKET = 20_000
NODE_WIDTH = 8


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash over word shingles: a bit is set if more than half the shingles' hashes set it.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle hashes as one shingle, a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(shingle_words)), strict=True)
                   ) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", n)
    return int(np.packbits(_set_bits(hashes) * 2 > n, bitorder="little").view("<u8")[0])


def _set_bits(hashes: np.ndarray, chunk: int = 65_536) -> np.ndarray:
    """How many hashes set each bit."""
    total = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), chunk):
        octets = hashes[start:start + chunk].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return total


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fingerprint long) of every whole text; NULL and empty texts give 0."""
    def rows(texts: list[str]) -> list[pa.Array]:
        values = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
        return [pa.array(values.view(np.int64))]

    return map_texts(docs, id_col, text_col, "fingerprint bigint", rows)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where successive codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _nodes(starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mask of the bits that each run of codes shares, and their values."""
    ones = np.bitwise_and.reduceat(codes, starts)
    return ones | ~np.bitwise_or.reduceat(codes, starts), ones


def close_pairs(groups: np.ndarray, codes: np.ndarray, max_distance: int,
                width: int = NODE_WIDTH, chunk: int = 4_096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of codes of one group at most ``max_distance`` bits apart, by descent of the tree.

    ``groups`` must be ascending and codes in Gray order within a group.
    """
    n = len(codes)
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    place = np.arange(n) - np.repeat(first, np.diff(np.r_[first, n]))
    levels, size = [], 1
    while True:  # from single codes up to one node for each group
        starts = np.flatnonzero(place % size == 0)
        levels.append((starts, *_nodes(starts, codes)))
        if len(starts) == len(first):
            break
        size *= width
    levels.reverse()
    root_of = np.repeat(np.arange(len(first)), np.diff(np.r_[first, n]))
    for at in range(0, n, chunk):
        query = np.arange(at, min(n, at + chunk))
        node, met = root_of[query], np.zeros(len(query), np.uint8)
        known = np.zeros(len(query), np.uint64)  # bits compared further up
        for depth, (starts, mask, ones) in enumerate(levels):
            met = met + np.bitwise_count((codes[query] ^ ones[node]) & mask[node] & ~known)
            keep = met <= max_distance
            query, node, met = query[keep], node[keep], met[keep]
            if depth + 1 == len(levels):
                break
            known = mask[node]
            below = levels[depth + 1][0]
            low = np.searchsorted(below, starts[node])
            high = np.searchsorted(below, np.r_[starts, n][node + 1])
            count = high - low
            query, met, known = (np.repeat(x, count) for x in (query, met, known))
            node = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        keep = query < node  # the last level has one node for each code
        yield query[keep], node[keep]


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Least index linked to each index, directly or through others, while pairs stream by."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_ = low != high
            a, b = a[open_], b[open_]
            np.minimum.at(root, high[open_], low[open_])
            while (root[root] != root).any():
                root = root[root]
    return root


def _split_mask(mask: int, parts: int) -> list[int]:
    """``mask`` widened by each of ``parts`` runs of the bits that it leaves free."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _keyed(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """Copy every row of a bucket to the finer buckets of its mask."""
    finer = None
    for mask, children in masks.items():
        own = F.array(*(F.lit(_signed(child)).cast("long") for child in children))
        finer = (F.when(F.col("mask") == _signed(mask), own) if finer is None
                 else finer.when(F.col("mask") == _signed(mask), own))
    return (rows.select("code", F.explode(finer).alias("mask"))
            .withColumn("shared", F.col("code").bitwiseAND(F.col("mask"))))


def buckets(codes: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """(code, mask, shared): codes dealt to buckets that agree on the bits of ``mask``.

    Any two codes at most ``max_distance`` bits apart meet in at least one bucket,
    and a bucket holds at most ``max_bucket`` codes, or ``2 ** (max_distance + 1)``
    where that is more.
    """
    parts = max_distance + 1
    masks = [0]
    open_ = codes.select("code", F.lit(0).cast("long").alias("mask"))
    done = None
    while masks:
        children = {mask: _split_mask(mask, parts) for mask in masks}
        dealt = _keyed(open_, children)
        sizes = dealt.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("size"))
        large = sizes.where(F.col("size") > max_bucket).select("mask", "shared").checkpoint()
        # Masks are few (at most ``parts`` times those before); a mask with no more than ``parts`` free bits stays.
        masks = sorted({row["mask"] % (1 << BITS) for row in large.select("mask").distinct().collect()})
        masks = [mask for mask in masks if BITS - mask.bit_count() > parts]
        if masks:
            large = large.where(F.col("mask").isin([_signed(mask) for mask in masks]))
            open_ = dealt.join(large, ["mask", "shared"], "left_semi").select("code", "mask")
            dealt = dealt.join(large, ["mask", "shared"], "left_anti").select("code", "mask", "shared")
        done = dealt if done is None else done.unionByName(dealt)
    return done


def close_codes(codes: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """(a, b): links that connect all distinct codes at most ``max_distance`` bits apart.

    Links within a bucket are reduced to one for each code, so a dense group gives
    as many rows as it has codes, not pairs.
    """
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        rows = 0

        def links(frame: pd.DataFrame) -> pd.DataFrame:
            codes = frame["code"].to_numpy().view(np.uint64)
            group = frame.groupby(["mask", "shared"], sort=False).ngroup().to_numpy()
            order = np.lexsort((gray_rank(codes), group))
            codes, group = codes[order], group[order]
            root = _forest(len(codes), close_pairs(group, codes, max_distance))
            own = np.flatnonzero(root != np.arange(len(codes)))
            return pd.DataFrame({"a": codes[own].view(np.int64), "b": codes[root[own]].view(np.int64)})

        for frame in frames:  # sorted by bucket; the last bucket of a frame may go on in the next
            held.append(frame)
            rows += len(frame)
            if rows < 2 * max_bucket:
                continue
            frame = pd.concat(held, ignore_index=True)
            last = (frame["mask"] == frame["mask"].iloc[-1]) & (frame["shared"] == frame["shared"].iloc[-1])
            yield links(frame[~last])
            held, rows = [frame[last]], int(last.sum())
        if rows:
            yield links(pd.concat(held, ignore_index=True))

    return (buckets(codes, max_distance, max_bucket).repartition("mask", "shared")
            .sortWithinPartitions("mask", "shared").mapInPandas(search, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text", max_bucket: int = MAX_BUCKET) -> DataFrame:
    """(id, fingerprint, component_id) with the least id reachable over fingerprints ``max_distance`` bits apart.

    Every row of ``docs`` gives one row.  Texts without words (NULL, empty, blank)
    share fingerprint 0 and are linked like any other; repeated rows fall in one
    component; a NULL id takes part but never names a component unless it is
    alone.  Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    codes = marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min(id_col).alias("least")).checkpoint()
    linked = edge_components(close_codes(codes.select("code"), max_distance, max_bucket))
    # Components are named by their least fingerprint until their least id is known.
    named = (codes.join(linked, codes["code"] == linked["node"], "left")
             .select("code", "least", F.coalesce("component", "code").alias("root")))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    names = named.join(least, "root").select("code", "component_id")
    return (marked.join(names, marked["fingerprint"] == names["code"])
            .select(id_col, "fingerprint", "component_id"))

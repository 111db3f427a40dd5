"""How the word use of each source differs from that of the others in its language.

Every source gives every frequent term of its language a share, in billionths and
rounded down, with a small constant added to each count.  Two sources are compared
by the sum of their absolute differences over all terms.

Most terms are missing from most sources, and all terms missing from a source have
the same share there.  So the sum starts from these two shares, is corrected for the
terms that one source has, and once more for those that both have.  The last part
needs a look at every pair of sources of a term: terms are rows of (source, share)
in source order, equal rows are merged with their number, and the rows of a task
form a prefix tree.  A node stands for all terms below it, so each pair of a node and
one of its ancestors is corrected once, with the number of terms that pass through.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.llm.batches import text_slices
from platewatch.session import ensure_checkpoint_dir

UNITS = 1_000_000_000
ADDED = 5
# Distinct terms that one task counts before it passes them on.
HELD_TERMS = 300_000
# A-Z become a-z, other letters and all bytes beyond ASCII stay, the rest separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def terms(text: str) -> list[bytes]:
    """Runs of letters and non-ASCII characters as UTF-8, only A-Z lower-cased."""
    return text.encode().translate(_TERM_BYTES).split()


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, n, sources) of the terms that at least ``min_docs`` documents of a language hold.

    ``docs`` has the text columns lang, source and text; ``sources`` has the term's count
    in each source that uses it.  Counts are added up within a task and then shuffled once,
    by language and term, so the many rare terms go no further.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(Counter)
        holders: dict = defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            found = [(*group, term, n, holders[group][term]) for group, own in counts.items() for term, n in own.items()]
            lang, source, term, n, held = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
                 pa.array(n, pa.int64()), pa.array(held, pa.int64())], ["lang", "source", "term", "n", "docs"])

        for batch, texts in text_slices(batches, column=2):
            for group, text in zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), texts):
                found = terms(text)
                counts[group].update(found)
                holders[group].update(set(found))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield rows()
                counts.clear()
                holders.clear()
        if any(counts.values()):
            yield rows()

    partial = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")
    by_source = (partial.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def _share(n: Column, total: Column) -> Column:
    """1 + floor(UNITS * (n + ADDED) / total) in exact arithmetic."""
    wide = F.lit(UNITS).cast("decimal(10,0)") * (n + ADDED).cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", wide, total.cast("decimal(19,0)"))


def tree_corrections(rows: DataFrame) -> DataFrame:
    """(lang, a, b, value): what terms in both ``a`` and ``b`` add to the distance of these sources.

    ``rows`` has lang, path (source, share, share of a missing term; in source order)
    and terms, the number of terms with that path.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column(1)
            names, share, missing = paths.flatten().flatten()
            offsets = np.asarray(paths.offsets)
            length = np.diff(offsets)
            first = offsets[:-1] - offsets[0]
            row = np.repeat(np.arange(len(length)), length)
            depth = np.arange(len(row)) - first[row]
            names = names.dictionary_encode()
            langs = batch.column(0).dictionary_encode()
            n_names = len(names.dictionary)
            source = np.asarray(langs.indices).astype(np.int64)[row] * n_names + np.asarray(names.indices)
            share, missing = np.asarray(share), np.asarray(missing)

            # An item continues the node of the row before while all items up to it are the same there.
            before = first[np.maximum(row - 1, 0)] + depth
            same = (row > 0) & (depth < length[row - 1])
            same &= (source[before] == source) & (share[before] == share)
            shared = np.minimum.reduceat(np.where(same, len(row), depth), first)
            is_new = depth >= shared[row]
            order = np.lexsort((row, depth))
            node = np.empty(len(row), np.int64)
            node[order] = np.cumsum(is_new[order]) - 1
            top = order[is_new[order]]  # the first item of each node
            passing = np.zeros(len(top), np.int64)
            np.add.at(passing, node, np.asarray(batch.column(2))[row])
            parent = np.where(depth[top] > 0, node[top - 1], -1)

            own, above = np.arange(len(top)), parent
            pairs, values = [], []
            while True:
                own, above = own[above >= 0], above[above >= 0]
                if not len(own):
                    break
                x, y = top[own], top[above]
                value = (np.abs(share[x] - share[y]) - np.abs(share[x] - missing[y])
                         - np.abs(missing[x] - share[y]) + np.abs(missing[x] - missing[y]))
                key, place = np.unique(source[y] * n_names + source[x] % n_names, return_inverse=True)
                total = np.zeros(len(key), np.int64)
                np.add.at(total, place, value * passing[own])
                pairs.append(key)
                values.append(total)
                above = parent[above]
            if pairs:
                key = np.concatenate(pairs)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(key // n_names // n_names)), names.dictionary.take(pa.array(key // n_names % n_names)),
                     names.dictionary.take(pa.array(key % n_names)), pa.array(np.concatenate(values))], ["lang", "a", "b", "value"])

    # Neighbours in the order of paths share the most nodes; a range of rows is a task, whatever language it holds.
    # Ranges are drawn up from the beginnings of paths, which keeps the sample that the driver gets small.
    ordered = (rows.select("lang", "path", "terms").repartitionByRange("lang", F.slice("path", 1, 3), F.xxhash64("path"))
               .sortWithinPartitions("lang", "path"))
    return (ordered.mapInArrow(run, "lang string, a string, b string, value bigint")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def _one_sided(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, a, b, gap, value): the distance of ``a`` and ``b`` as if no term were in either (gap), and what ``a``'s terms add to it.

    The terms of ``a`` are sorted once together with the missing-term shares of all
    other sources, which turns each sum of absolute differences into running sums.
    """
    held = shares.groupBy("lang", F.col("source").alias("a"), F.col("share").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    other = groups.select("lang", F.col("source").alias("b"), F.col("missing").alias("at"))
    pairs = (groups.select("lang", F.col("source").alias("a"), "n_terms", "missing").join(other, "lang")
             .where(F.col("a") != F.col("b")))
    events = held.unionByName(pairs.withColumn("n", F.lit(0).cast("bigint")), allowMissingColumns=True)
    whole = Window.partitionBy("lang", "a")
    upto = whole.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    weight = F.col("n") * F.col("at")
    n_below, below = F.sum("n").over(upto), F.sum(weight).over(upto)
    n_all, all_ = F.sum("n").over(whole), F.sum(weight).over(whole)
    apart = F.abs(F.col("missing") - F.col("at"))
    return (events.withColumn("value", all_ - 2 * below - F.col("at") * (n_all - 2 * n_below) - n_all * apart)
            .where(F.col("b").isNotNull()).select("lang", "a", "b", (F.col("n_terms") * apart).alias("gap"), "value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language of ``docs``.

    Part ``pair`` ranks all other sources of the language by their distance; part
    ``term`` the ``top_terms`` terms that the source uses most above its language.
    Ties go to the lesser item.  Terms count if at least ``min_docs`` documents of the
    language hold them; a language without such terms has distances of 0.  NULL lang,
    source or text reads as the empty string, every row counts as a document of its
    own, other columns are not read, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = frequent_terms(texts, min_docs).withColumnRenamed("n", "lang_n").checkpoint()
    rows = kept.select("lang", "term", "lang_n", F.inline("sources"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), (F.sum("lang_n") + ADDED * F.count(F.lit(1))).alias("lang_total"))
    total = F.coalesce("n", F.lit(0)) + ADDED * F.col("n_terms")
    groups = (texts.select("lang", "source").distinct()
              .join(rows.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
              .join(langs, "lang", "left")
              .select("lang", "source", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), "lang_total", total.alias("total"),
                      F.coalesce(_share(F.lit(0).cast("bigint"), total), F.lit(0)).alias("missing")).checkpoint())
    shares = (rows.join(groups.drop("n_terms"), ["lang", "source"])
              .select("lang", "source", "term", "missing", _share(F.col("n"), F.col("total")).alias("share"),
                      _share(F.col("lang_n"), F.col("lang_total")).alias("lang_share")).checkpoint())

    paths = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "missing"))).alias("path"))
             .where(F.size("path") > 1).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")))
    both = tree_corrections(paths)
    single = _one_sided(groups, shares)
    parts = [single.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), (F.col("gap") + F.col("value")).alias("value"))]
    parts += [part.select("lang", F.col(x).alias("source"), F.col(y).alias("item"), "value")
              for part, x, y in ((single, "b", "a"), (both, "a", "b"), (both, "b", "a"))]
    pairs = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = (shares.where(F.col("share") > F.col("lang_share"))
             .select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    return (ranked.withColumn("part", F.lit("pair")).unionByName(above.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))

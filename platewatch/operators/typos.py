"""Pairs of texts that one or two typing errors turn into each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def letters_left(texts: DataFrame) -> DataFrame:
    """(text, key): a hash of what is left of each text without up to two of its characters.

    A text of n characters has about n * n / 2 keys, each of them once.
    """
    length = F.length("text")

    def without(first: Column, second: Column) -> Column:
        between = F.substring("text", first + 1, second - first - 1)
        return F.xxhash64(F.concat(F.substring("text", F.lit(1), first - 1), between, F.substring("text", second + 1, length)))

    # Places behind the last character take none.
    keys = F.transform(F.sequence(F.lit(1), length + 1),
                       lambda first: F.transform(F.sequence(first + 1, length + 2), lambda second: without(first, second)))
    # A few small partitions of texts become very many keys: spread them first.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartition(tasks, "text").select("text", F.explode(F.array_distinct(F.flatten(keys))).alias("key"))


def one_or_two_edits_apart(texts: DataFrame) -> DataFrame:
    """(a, b, edits) for all pairs of the distinct ``texts`` (one column, text), ``a`` being the lesser.

    An edit inserts, deletes or replaces one character.  Texts two edits apart have a common
    rest once each has lost at most two characters, so they share a key.  Keys hold nearly a
    whole text each: a word that many texts share brings no others together, and a group on
    one key is about as large as the result that it leads to.  The keys take hundreds of times
    the room of the texts, which Spark's estimate doesn't know: the join must not broadcast them.
    """
    keys = letters_left(texts)
    pairs = (keys.select("key", F.col("text").alias("a")).join(keys.select("key", F.col("text").alias("b")).hint("merge"), "key")
             .where(F.col("a") < F.col("b")).select("a", "b").distinct())
    return pairs.withColumn("edits", F.levenshtein("a", "b", 2)).where(F.col("edits") > 0)

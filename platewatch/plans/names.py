"""Trading-name normalisation and cuisine reclassification.

Names are compared after folding case, removing apostrophes and dots, turning other
punctuation into blanks, collapsing blanks and dropping stop words, all with built-in string and array
functions.  Grouping on the normalised key is a partial-aggregated group-by,
so a chain with very many locations is combined map-side.

Cuisine reclassification starts from known corrections (pizza places belong under
Italian) and learns the rest from the data: a name word is a cuisine marker when
most chains whose name holds it share one cuisine.  Chains are counted, not
restaurants, so one large chain marks nothing.  Every aggregate is keyed by word and
cuisine, bounded by the vocabulary of names and the cuisine list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.operators.typos import one_or_two_edits_apart
from platewatch.session import ensure_checkpoint_dir

# Words that do not distinguish one trading name from another: articles,
# conjunctions and company-form suffixes.
NAME_STOP_WORDS: tuple[str, ...] = (
    "a", "an", "and", "at", "co", "company", "corp", "corporation", "inc", "incorporated",
    "llc", "ltd", "of", "the",
)


# Cuisines filed apart from the one they belong to.
CUISINE_CORRECTIONS: dict[str, str] = {"Pizza": "Italian"}


def corrected_cuisine(corrections: dict[str, str], c: str = "cuisine_description") -> Column:
    """The right cuisine where ``corrections`` names the filed one; each is applied once."""
    right = F.lit(None).cast("string")
    for filed, cuisine in corrections.items():
        right = F.when(F.col(c) == filed, F.lit(cuisine)).otherwise(right)
    return F.coalesce(right, F.col(c))


def name_words(dba: str | Column = "dba", stop_words: tuple[str, ...] = NAME_STOP_WORDS) -> Column:
    """Lower-case words of a name without punctuation or stop words (letters of any script kept)."""
    col = F.col(dba) if isinstance(dba, str) else dba
    # Case folding: lower case, with the final sigma folded like any sigma.
    folded = F.translate(F.lower(col), "ς", "σ")
    joined = F.regexp_replace(folded, "['\u2019\u2018`.]", "")
    # Combining marks belong to their letter in many scripts.
    cleaned = F.trim(F.regexp_replace(joined, r"[^\p{L}\p{M}\p{N}]+", " "))
    words = F.filter(F.split(cleaned, " "), lambda w: w != F.lit(""))
    if not stop_words:
        return words
    # Filtering (not a set difference) keeps word order and repeated words.
    return F.filter(words, lambda w: ~w.isin(*stop_words))


def normalised_name(dba: str | Column = "dba", stop_words: tuple[str, ...] = NAME_STOP_WORDS) -> Column:
    """Chain key of a name; a name made only of stop words keeps its words."""
    col = F.col(dba) if isinstance(dba, str) else dba
    kept = name_words(col, stop_words)
    every = name_words(col, ())
    return F.array_join(F.when(F.size(kept) > 0, kept).otherwise(every), " ")


def chain_name_normalization(inspections: DataFrame, stop_words: tuple[str, ...] = NAME_STOP_WORDS) -> DataFrame:
    """Each distinct trading name with its chain key and the size of the chain it joins.

    One row per non-null ``dba``: ``chain_key`` (the normalised name),
    ``name_locations`` (distinct restaurants under this exact name),
    ``chain_variants`` (distinct raw names sharing the key) and
    ``chain_locations`` (distinct restaurants under any of them).
    """
    pairs = (inspections.where(F.col("dba").isNotNull() & F.col("camis").isNotNull())
             .select("dba", "camis").distinct())
    # Each distinct name is normalised once, then joined back to its restaurants.
    keys = pairs.select("dba").distinct().withColumn("chain_key", normalised_name("dba", stop_words))
    named = pairs.join(keys, on="dba", how="inner")
    per_name = named.groupBy("dba", "chain_key").agg(F.count(F.lit(1)).alias("name_locations"))
    per_key = named.groupBy("chain_key").agg(
        F.count_distinct("dba").alias("chain_variants"),
        F.count_distinct("camis").alias("chain_locations"))
    return (per_name.join(per_key, on="chain_key", how="inner")
            .select("dba", "chain_key", "name_locations", "chain_variants", "chain_locations"))


# Stand-in for a missing time when ordering a restaurant's records.
EARLIEST = "0001-01-01 00:00:00"


def restaurant_cuisines(inspections: DataFrame) -> DataFrame:
    """(camis, dba, cuisine_description) as most recently recorded for each restaurant.

    Records are ordered by record time, then inspection time, then the values
    themselves, so ties pick the same record on every run.
    """
    rows = inspections.where(F.col("camis").isNotNull() & F.col("cuisine_description").isNotNull()
                             & F.col("dba").isNotNull())
    earliest = F.lit(EARLIEST).cast("timestamp_ntz")
    latest = F.max(F.struct(
        F.coalesce("record_date", "inspection_date", earliest).alias("recorded"),
        F.coalesce("inspection_date", earliest).alias("inspected"),
        F.col("cuisine_description"), F.col("dba")))
    return (rows.groupBy("camis").agg(latest.alias("r"))
            .select("camis", F.col("r.dba").alias("dba"), F.col("r.cuisine_description").alias("cuisine_description")))


def cuisine_markers(words: DataFrame, min_chains: int = 3, min_share: float = 0.75) -> DataFrame:
    """Name words that point to one cuisine: (word, marker_cuisine, support, share), in chains."""
    per_cuisine = words.groupBy("word", "refiled").agg(F.count_distinct("chain").alias("n"))
    by_word = Window.partitionBy("word")
    ranked = (per_cuisine
              .withColumn("support", F.sum("n").over(by_word))
              .withColumn("top", F.row_number().over(by_word.orderBy(F.col("n").desc(), F.col("refiled")))))
    return (ranked.where((F.col("top") == 1) & (F.col("support") >= min_chains)
                         & (F.col("n") >= F.lit(min_share) * F.col("support")))
            .select("word", F.col("refiled").alias("marker_cuisine"), "support",
                    (F.col("n") / F.col("support")).alias("share")))


def cuisine_reclassification(inspections: DataFrame, min_chains: int = 3, min_share: float = 0.75,
                             corrections: dict[str, str] | None = None) -> DataFrame:
    """Restaurants that belong under another cuisine than the one they are filed under.

    One row per such restaurant: camis, dba, cuisine_description (as filed),
    suggested_cuisine and, where a name word led to it, that marker ``word`` with its
    ``support`` (chains whose name holds it) and ``share`` (of them under the
    suggestion).  The strongest marker wins; without one the known corrections apply.
    """
    known = CUISINE_CORRECTIONS if corrections is None else corrections
    restaurants = restaurant_cuisines(inspections).withColumn("refiled", corrected_cuisine(known))
    words = restaurants.select("camis", "refiled", normalised_name("dba").alias("chain"),
                               F.explode(F.array_distinct(name_words("dba"))).alias("word"))
    hits = (words.join(cuisine_markers(words, min_chains, min_share), on="word")
            .where(F.col("marker_cuisine") != F.col("refiled")))
    best = F.max_by(F.struct("marker_cuisine", "word", "support", "share"), F.struct("share", "support", F.col("word")))
    return (restaurants.join(hits.groupBy("camis").agg(best.alias("b")), on="camis", how="left")
            .withColumn("suggested_cuisine", F.coalesce("b.marker_cuisine", "refiled"))
            .where(F.col("suggested_cuisine") != F.col("cuisine_description"))
            .select("camis", "dba", "cuisine_description", "suggested_cuisine", F.col("b.word").alias("word"),
                    F.col("b.support").alias("support"), F.col("b.share").alias("share")))


def cuisine_correction(before: DataFrame, after: DataFrame) -> DataFrame:
    """The cuisine ranking ``after`` a correction with each pair's count and rank ``before`` it."""
    keys = ["cuisine_description", "violation_code"]
    old = before.select(*(F.col(k).alias(f"old_{k}") for k in keys), F.col("count").alias("count_before"),
                        F.col("rank").alias("rank_before"))
    same = F.col(keys[0]).eqNullSafe(F.col(f"old_{keys[0]}")) & F.col(keys[1]).eqNullSafe(F.col(f"old_{keys[1]}"))
    return after.join(old, same, "left").select(*keys, "count", "rank", "count_before", "rank_before")


def similar_names(inspections: DataFrame, min_length: int = 8) -> DataFrame:
    """Pairs of trading names that one or two typing errors turn into each other, with their locations.

    Names are compared in lower case and with single blanks; accents and punctuation count.
    Names of fewer than ``min_length`` characters are left out.
    """
    ensure_checkpoint_dir(inspections.sparkSession)
    name = F.btrim(F.regexp_replace(F.lower("dba"), r"(?U)\s+", " "))
    held = (inspections.where(F.col("camis").isNotNull() & F.col("dba").isNotNull())
            .select(name.alias("text"), "camis").where(F.length("text") >= min_length)
            .groupBy("text").agg(F.count_distinct("camis").alias("locations")).checkpoint())
    a, b = (held.select(F.col("text").alias(x), F.col("locations").alias(f"locations_{x}")) for x in "ab")
    return (one_or_two_edits_apart(held.select("text")).join(a, "a").join(b, "b")
            .select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "edits", "locations_a", "locations_b"))

"""Next-grade prediction from a restaurant's graded inspection history.

The model is a table of observed transitions: from each letter-graded
inspection day of a restaurant to its next one, counted by the features of
the earlier day (its grade and score band).  The prediction for a state is
its most frequent next grade, backing off to the grade alone and then to
all transitions, however few, when a state was seen fewer than ``min_support`` times.
Training, scoring and evaluation are group-bys and equi-joins on the small
state key; per-restaurant ordering windows over graded days, one row per
restaurant and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.operators import real_inspection_rows
from platewatch.schema import LETTER_GRADES

# Score bands of a graded inspection: A range, B range, C range.
SCORE_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("0-13", None, 13), ("14-27", 14, 27), ("28+", 28, None),
)


def score_band(score: str | Column = "score") -> Column:
    """Band of a score; NULL stays NULL."""
    col = F.col(score) if isinstance(score, str) else score
    expr = None
    for label, low, high in SCORE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (col >= low)
        if high is not None:
            cond = cond & (col <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def graded_days(inspections: DataFrame) -> DataFrame:
    """(camis, day, grade, band): letter-graded inspection days with the day's greatest score."""
    return (real_inspection_rows(inspections)
            .where(F.col("grade").isin(*LETTER_GRADES))
            .groupBy("camis", "day")
            .agg(F.min("grade").alias("grade"), F.max("score").alias("score"))
            .withColumn("band", F.coalesce(score_band("score"), F.lit("unknown")))
            .drop("score"))


def transitions(days: DataFrame) -> DataFrame:
    """(camis, day, grade, band, next_day, next_grade) for consecutive graded days."""
    by_camis = Window.partitionBy("camis").orderBy("day")
    return (days.withColumn("next_day", F.lead("day").over(by_camis))
            .withColumn("next_grade", F.lead("grade").over(by_camis)))


def fit(pairs: DataFrame, min_support: int = 20) -> dict[str, DataFrame]:
    """Most frequent next grade per state, per grade alone, and overall, with probabilities."""
    seen = pairs.where(F.col("next_grade").isNotNull())

    def table(keys: list[str], least: int = min_support) -> DataFrame:
        counted = seen.groupBy(*keys, "next_grade").agg(F.count(F.lit(1)).alias("n"))
        window = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
        return (counted.withColumn("support", F.sum("n").over(window))
                .withColumn("pick", F.row_number().over(window.orderBy(F.col("n").desc(), F.col("next_grade"))))
                .where((F.col("pick") == 1) & (F.col("support") >= least))
                .select(*keys, F.col("next_grade").alias("predicted_grade"),
                        (F.col("n") / F.col("support")).alias("probability")))

    return {"state": table(["grade", "band"]), "grade": table(["grade"]), "overall": table([], 1)}


def predict(states: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Add predicted_grade and probability to rows holding ``grade`` and ``band``."""
    def renamed(df: DataFrame, suffix: str) -> DataFrame:
        return (df.withColumnRenamed("predicted_grade", f"p_{suffix}")
                .withColumnRenamed("probability", f"q_{suffix}"))

    overall = model["overall"].first()
    scored = (states.join(renamed(model["state"], "state"), on=["grade", "band"], how="left")
              .join(renamed(model["grade"], "grade"), on="grade", how="left"))
    fallback_grade = F.lit(overall["predicted_grade"] if overall else None)
    fallback_prob = F.lit(overall["probability"] if overall else None).cast("double")
    return (scored
            .withColumn("predicted_grade", F.coalesce("p_state", "p_grade", fallback_grade))
            .withColumn("probability", F.coalesce("q_state", "q_grade", fallback_prob))
            .drop("p_state", "q_state", "p_grade", "q_grade"))


def grade_prediction(inspections: DataFrame, min_support: int = 20) -> DataFrame:
    """Predicted grade of each restaurant's next graded inspection.

    One row per restaurant with a letter-graded day: camis, last_graded_day,
    last_grade, score_band, predicted_grade and its estimated probability.
    """
    pairs = transitions(graded_days(inspections))
    model = fit(pairs, min_support)
    current = pairs.where(F.col("next_day").isNull())
    return (predict(current, model)
            .select("camis", F.col("day").alias("last_graded_day"), F.col("grade").alias("last_grade"),
                    F.col("band").alias("score_band"), "predicted_grade", "probability"))


def holdout_accuracy(inspections: DataFrame, cutoff: dt.date, min_support: int = 20) -> dict[str, float]:
    """Accuracy on transitions after ``cutoff`` of a model fit on those before it.

    Returns the model's accuracy, the accuracy of repeating the last grade,
    that of always answering the most common grade, and the number of tests.
    """
    pairs = transitions(graded_days(inspections)).where(F.col("next_grade").isNotNull())
    train = pairs.where(F.col("next_day") < F.lit(cutoff))
    test = pairs.where(F.col("day") >= F.lit(cutoff))
    model = fit(train, min_support)
    majority = model["overall"].first()
    scored = predict(test, model)
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_grade") == F.col("next_grade")).cast("double")).alias("model"),
        F.avg((F.col("grade") == F.col("next_grade")).cast("double")).alias("repeat_last"),
        F.avg((F.col("next_grade") == F.lit(majority["predicted_grade"] if majority else None))
              .cast("double")).alias("majority"),
    ).first()
    return {"tests": float(row["n"]), "model": row["model"], "repeat_last": row["repeat_last"],
            "majority": row["majority"]}

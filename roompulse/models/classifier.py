"""Logistic regression and the hold-out split shared by the prediction models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.scratch import materialize_with_metrics

HOLD_OUT_EVERY = 5


def is_held_out(room_id_col: str) -> Column:
    """Check whether a room is in the 20% hold-out set, which is scored but never trained on."""
    return F.col(room_id_col) % HOLD_OUT_EVERY == 0


def fit_probability(
    examples: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression of the boolean `label_col` on the SQL expressions `features`.

    Returns the model as a column expression, so scoring needs neither a UDF nor a shuffle.
    All examples are used, with duplicates aggregated into weighted rows. Falls back to the
    smoothed base rate unless both classes are present.
    """
    feature_cols = [F.expr(feature).cast("double") for feature in features]
    weighted_df, counts = materialize_with_metrics(
        examples.groupBy(F.array(*feature_cols).alias("values"), label_col).count(),
        all="coalesce(sum(count), 0)",
        positive=f"coalesce(sum(IF({label_col}, count, 0)), 0)",
    )
    if counts["positive"] in (0, counts["all"]):
        return F.lit((counts["positive"] + 1) / (counts["all"] + 2))

    train_df = weighted_df.select(
        array_to_vector(F.col("values")).alias("features"),
        F.col(label_col).cast("double").alias("label"),
        F.col("count").cast("double"),
    )
    # The L2 penalty is equivalent to a standard normal prior and weakens as the training set grows.
    model = LogisticRegression(weightCol="count", regParam=1 / counts["all"]).fit(
        train_df
    )
    terms = (
        col * float(weight) for col, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))

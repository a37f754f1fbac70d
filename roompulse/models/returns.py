"""Predict whether a room will broadcast the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.models.classifier import fit_probability
from roompulse.operators.room_timelines import room_observations
from roompulse.scratch import materialize, materialize_with_metrics

# Use four full weeks of labels so that every day of the week has equal weight.
TRAINING_DAYS = 28

FEATURES = (
    "days_live / days_known",
    "days_away = 1",
    "ln(days_away)",
    "ln(mean_hours)",
    "days_known = 1",
    "live_at_midnight",
)


def _build_return_features(room_days: DataFrame, training_days: int) -> DataFrame:
    """Build each room's features from the history prior to each `target` (days before the last date)."""
    targets = F.explode(F.sequence(F.lit(0), F.least("age", F.lit(training_days))))
    prior_days_filter = "FILTER (WHERE age > target)"
    return (
        room_days.withColumn("target", targets)
        .groupBy("rid", "target")
        .agg(
            F.expr("bool_or(age = target) AS returned"),
            F.expr(f"count(*) {prior_days_filter} AS days_live"),
            F.expr(f"max(age - target) {prior_days_filter} AS days_known"),
            F.expr(f"min(age - target) {prior_days_filter} AS days_away"),
            F.expr(f"avg(hours) {prior_days_filter} AS mean_hours"),
            F.expr("bool_or(age = target + 1 AND stayed_late) AS live_at_midnight"),
        )
        .filter("days_live > 0")
    )


def predict_returns(
    history: DataFrame, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Return `(rid, days_live, returned, probability)` for the last date, predicted from earlier dates.

    Training labels come from the `training_days` dates before the last, each with features built
    from all history prior to that date. `training_days` caps the number of examples per room, and
    the cost grows with it. The output's `returned` is the actual outcome, held out from training.
    """
    room_days, metrics = materialize_with_metrics(
        room_observations(history)
        .groupBy("rid", F.expr("date(crawled_at) AS live_date"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1, hour(crawled_at)))) AS hours"),
            F.expr(
                "bool_or(hour(crawled_at) = 23 AND minute(crawled_at) >= 40) AS stayed_late"
            ),
        ),
        last="string(max(live_date))",
    )
    age = F.datediff(F.lit(metrics["last"]).cast("date"), "live_date")
    features = materialize(
        _build_return_features(room_days.withColumn("age", age), training_days)
    )
    probability = fit_probability(features.filter("target > 0"), FEATURES, "returned")
    return features.filter("target = 0").select(
        "rid", "days_live", "returned", probability.alias("probability")
    )

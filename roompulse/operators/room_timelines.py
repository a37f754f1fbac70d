"""Room activity over time: live sessions, name changes, category transitions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.functions.clock import HOUR, MINUTE, duration, window_start
from roompulse.operators.ordering import number_runs
from roompulse.operators.skew import transform_by_group_size
from roompulse.scratch import materialize, materialize_with_metrics

SESSION_GAP = 30 * MINUTE


def room_observations(history: DataFrame) -> DataFrame:
    """Return the observations with a non-null `rid` and `crawled_at`."""
    return history.dropna(subset=["rid", "crawled_at"])


def live_dates(history: DataFrame) -> DataFrame:
    """Return the distinct `(rid, live_date)` pairs on which rooms were observed."""
    return (
        room_observations(history)
        .selectExpr("rid", "date(crawled_at) AS live_date")
        .distinct()
    )


def _sessionize(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each room's `[first, last]` intervals into sessions.

    The `times` column holds the number of distinct timestamps in an interval.
    """
    room_window = Window.partitionBy("rid").orderBy("first", F.desc("times"))
    previous_max_end = F.max("last").over(
        room_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = room_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumn("seen_until", previous_max_end)
        .withColumn("is_break", F.expr("first - seen_until") > duration(gap_seconds))
        .withColumn("session", F.count_if("is_break").over(cumulative_window))
        .groupBy("rid", "session")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.expr("sum(IF(first <= seen_until, 0, times)) AS sightings"),
            F.max("hot").alias("peak_hot"),
            F.count_distinct("cate").alias("categories"),
        )
        .drop("session")
    )


def live_sessions(history: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Sessionize each room's observations, splitting on gaps longer than `gap_seconds`.

    Observations in the same time bucket of `gap_seconds` always share a session. Skewed rooms are
    pre-aggregated by bucket and category to reduce the number of rows in each room's task.
    """

    def sessionize_directly(df: DataFrame) -> DataFrame:
        intervals = df.selectExpr(
            "*", "crawled_at AS first", "crawled_at AS last", "1 AS times"
        )
        return _sessionize(intervals, gap_seconds)

    def sessionize_by_bucket(df: DataFrame) -> DataFrame:
        bucket = window_start("crawled_at", gap_seconds).alias("period")
        bounds = [F.min("crawled_at").alias("first"), F.max("crawled_at").alias("last")]
        counts = df.groupBy("rid", bucket).agg(
            *bounds, F.expr("count(DISTINCT crawled_at) times")
        )
        peaks = df.groupBy("rid", bucket, "cate").agg(
            *bounds, F.max("hot").alias("hot")
        )
        return _sessionize(
            counts.unionByName(peaks, allowMissingColumns=True), gap_seconds
        )

    observations = room_observations(history).select("rid", "crawled_at", "cate", "hot")
    return transform_by_group_size(
        observations, "rid", sessionize_directly, sessionize_by_bucket
    )


def _detect_changes(history: DataFrame, column: str) -> DataFrame:
    """Return each change in a room's `column`, with the `previous` value and a `run` number.

    If several values share a timestamp, the smallest is used.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("rid", "crawled_at").agg(F.min(column).alias(column))

    def get_run_starts(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("crawled_at")
        with_previous = df.withColumn("previous", F.lag(column).over(window))
        changed = with_previous.filter(f"NOT previous <=> {column}")
        return changed.withColumn("run", F.row_number().over(window))

    def detect_by_hour(df: DataFrame) -> DataFrame:
        bucketed = deduplicate(df).withColumn("slice", window_start("crawled_at", HOUR))
        run_starts = materialize(
            get_run_starts(bucketed, "rid", "slice").drop("previous", "run")
        )
        return number_runs(run_starts, ["rid"], ["crawled_at"], column).filter(
            "starts_run"
        )

    observations = history.select("rid", "crawled_at", column).dropna()
    return transform_by_group_size(
        observations,
        "rid",
        lambda df: get_run_starts(deduplicate(df), "rid"),
        detect_by_hour,
    )


def name_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of host names per room. The current name has a null `valid_to`."""
    # Each name change opens a validity interval and closes the previous one.
    bounds = _detect_changes(history, "name").selectExpr(
        "rid",
        """stack(2,
            run, name, crawled_at, NULL,
            run - 1, previous, NULL, crawled_at) AS (name_no, name, valid_from, valid_to)""",
    )
    return (
        bounds.filter("name_no > 0")
        .groupBy("rid", F.col("name_no").cast("int").alias("name_no"), "name")
        .agg(
            F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
    )


def category_moves(history: DataFrame) -> DataFrame:
    """Count the transitions and distinct rooms for each pair of consecutive categories."""
    transitions = (
        _detect_changes(history, "cate")
        .filter("previous IS NOT NULL")
        .groupBy(F.col("previous").alias("from_cate"), F.col("cate").alias("to_cate"))
        .agg(F.count("*").alias("switches"), F.count_distinct("rid").alias("rooms"))
    )
    total_outgoing = F.sum("switches").over(Window.partitionBy("from_cate"))
    return transitions.withColumn("share", F.col("switches") / total_outgoing)


def retention(history: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of rooms first observed on the same date."""
    cohort_date = F.min("live_date").over(Window.partitionBy("rid"))
    live_counts, metrics = materialize_with_metrics(
        live_dates(history)
        .withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", "live_date")
        .agg(F.count("*").alias("live_rooms")),
        last="string(max(live_date))",
    )
    dates = F.sequence("cohort_date", F.lit(metrics["last"]).cast("date"))
    date_spine = live_counts.filter("live_date = cohort_date").select(
        "cohort_date",
        F.col("live_rooms").alias("cohort_rooms"),
        F.explode(dates).alias("live_date"),
    )
    filled = date_spine.join(live_counts, ["cohort_date", "live_date"], "left").fillna(
        {"live_rooms": 0}
    )
    return filled.selectExpr(
        "cohort_date",
        "datediff(live_date, cohort_date) AS days_later",
        "cohort_rooms",
        "live_rooms",
        "live_rooms / cohort_rooms AS retention",
    )

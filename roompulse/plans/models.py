"""Queries that train a model and return its predictions alongside the held-out ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roompulse.models.categories import infer_categories
from roompulse.models.forecast import forecast_last_day
from roompulse.models.links import score_new_links
from roompulse.models.returns import predict_returns
from roompulse.models.schedules import segment_rooms
from roompulse.sources.archive import heat_history, room_docs, room_recrawls


def category_heat_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each category's hourly heat on the last date from its daily seasonality."""
    return forecast_last_day(heat_history(spark, folder))


def room_return_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each room's probability of broadcasting on the last date, as of the previous day."""
    return predict_returns(heat_history(spark, folder))


def room_schedule_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster rooms into four segments by the hours of the day at which they broadcast."""
    return segment_rooms(heat_history(spark, folder))


def room_category_from_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each room's category from its friends, even if the room was never observed live."""
    return infer_categories(room_docs(spark, folder), heat_history(spark, folder))


def friend_link_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict how likely each room is to add each friend-of-friend candidate."""
    return score_new_links(room_docs(spark, folder), room_recrawls(spark, folder))

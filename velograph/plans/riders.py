"""Rider-class prediction: learn members versus casual riders and fill in missing classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.operators import trips as T
from velograph.operators.classifier import LABELS, fit_rider_model, score_riders
from velograph.sources.tables import rides


def split_trips(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Latest delivery per ride, split into training, held-out (ride_id ending in '0') and unlabelled trips."""
    latest = T.latest_deliveries(rides(spark, data_dir), T.RIDE_COLUMNS)
    labelled = F.col("member_casual").isin(*LABELS)
    held = F.col("ride_id").endswith("0")
    train = latest.where(labelled & ~held)
    holdout = latest.where(labelled & held)
    unlabelled = latest.where(~labelled | F.col("member_casual").isNull())
    return train, holdout, unlabelled


def member_casual_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rider class and member probability for held-out and unlabelled trips."""
    train, holdout, unlabelled = split_trips(spark, data_dir)
    model = fit_rider_model(train)
    return score_riders(model, holdout.unionByName(unlabelled))

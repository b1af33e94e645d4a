"""Telling members from casual riders with a Spark ML pipeline.

Features are built with built-in expressions from the trip columns: bike type,
start hour, weekday, ride time (log-scaled), great-circle distance between the
trip's own positions, round trip and weekend flags, and the origin station.
Categorical columns are indexed (unseen or null values get their own index)
and one-hot encoded; a logistic regression is fitted on the labelled training
trips. Training and scoring are distributed; no rows are collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velograph.functions.geo import haversine_km
from velograph.functions.instants import duration_seconds

LABELS = ("member", "casual")
NUMERIC = ["log_duration", "log_km", "round_trip", "weekend", "no_end", "km_missing", "duration_missing"]


def trip_features(trips: DataFrame) -> DataFrame:
    """Adds the model's feature columns to a trip table (nulls become explicit indicators)."""
    d = duration_seconds("started_at", "ended_at")
    km = haversine_km("start_lat", "start_lng", "end_lat", "end_lng")
    dow = F.dayofweek("started_at")
    return trips.select(
        "*",
        F.coalesce(F.col("rideable_type"), F.lit("unknown")).alias("_type"),
        F.coalesce(F.hour("started_at").cast("string"), F.lit("na")).alias("start_hour"),
        F.coalesce(dow.cast("string"), F.lit("na")).alias("weekday"),
        F.coalesce(F.log1p(F.greatest(d, F.lit(0.0))), F.lit(0.0)).alias("log_duration"),
        F.coalesce(F.log1p(km), F.lit(0.0)).alias("log_km"),
        (F.col("start_station_id") == F.col("end_station_id")).cast("double").alias("_rt"),
        F.when(dow.isin(1, 7), 1.0).otherwise(0.0).alias("weekend"),
        F.col("end_station_id").isNull().cast("double").alias("no_end"),
        km.isNull().cast("double").alias("km_missing"),
        d.isNull().cast("double").alias("duration_missing"),
    ).withColumn("round_trip", F.coalesce("_rt", F.lit(0.0))).drop("_rt").withColumn(
        "rideable_type_f", F.col("_type")
    ).withColumn(
        "start_station_f",
        F.when(F.col("start_station_id").isNull() | (F.col("start_station_id") == ""), F.lit("none")).otherwise(
            F.col("start_station_id")
        ),
    )


def _pipeline() -> Pipeline:
    cats = ["rideable_type_f", "start_hour", "weekday", "start_station_f"]
    idx = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + NUMERIC, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-3, elasticNetParam=0.0)
    return Pipeline(stages=[idx, enc, vec, lr])


def fit_rider_model(train: DataFrame) -> PipelineModel:
    """Fit on labelled trips; ``label`` is 1.0 for members and 0.0 for casual riders."""
    labelled = trip_features(train).withColumn("label", (F.col("member_casual") == "member").cast("double"))
    labelled = labelled.persist()
    try:
        return _pipeline().fit(labelled)
    finally:
        labelled.unpersist()


def score_riders(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """ride_id, predicted ('member' when p_member >= 0.5, else 'casual') and p_member."""
    scored = model.transform(trip_features(trips))
    p = vector_to_array("probability")[1]
    return scored.select(
        "ride_id",
        F.when(p >= 0.5, F.lit("member")).otherwise(F.lit("casual")).alias("predicted"),
        p.alias("p_member"),
    )

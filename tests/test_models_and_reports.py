"""The rider classifier's held-out quality and the end-to-end trip report."""

import math
import os

from pyspark.sql import functions as F

from velograph.plans import reports, riders


def test_classifier_beats_the_majority_and_the_prior(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    pred = riders.member_casual_classifier(spark, data_dir)
    train, holdout, unlabelled = riders.split_trips(spark, data_dir)
    share = train.agg(F.avg((F.col("member_casual") == "member").cast("double"))).first()[0]
    scored = pred.join(holdout.select("ride_id", "member_casual"), "ride_id")
    loss = -F.when(F.col("member_casual") == "member", F.log(F.greatest("p_member", F.lit(1e-15)))).otherwise(
        F.log(F.greatest(1 - F.col("p_member"), F.lit(1e-15)))
    )
    r = scored.agg(
        F.avg((F.col("predicted") == F.col("member_casual")).cast("double")).alias("acc"),
        F.avg(loss).alias("ll"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n >= 2000
    assert r.acc >= max(share, 1 - share) + 0.02
    assert r.ll < -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert pred.count() == holdout.count() + unlabelled.count()
    bad = pred.where((F.col("p_member") < 0) | (F.col("p_member") > 1) | ((F.col("p_member") >= 0.5) != (F.col("predicted") == "member")))
    assert bad.count() == 0


def test_trip_reports_cover_every_report(spark, sf01):
    out = reports.trip_reports_run(spark, sf01)
    kinds = {r.report for r in out.select("report").distinct().collect()}
    assert kinds == {"busiest_out", "busiest_in", "nearest_distance", "nearest_duration", "network_distance"}
    ranks = sorted(r.rank for r in out.where(F.col("report") == "network_distance").collect())
    assert ranks == list(range(1, len(ranks) + 1))

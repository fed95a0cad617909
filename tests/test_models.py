"""Held-out accuracy of the run models."""

import os

import numpy as np
from pyspark.sql import functions as F

from sparktally.operators import runs as RN
from sparktally.plans import runs
from sparktally.plans.common import load


def test_run_time_model_halves_the_scenario_mean_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    pred = runs.run_time_model(spark, data_dir).toPandas()
    rmse = float(np.sqrt(((pred.actual_seconds - pred.predicted_seconds) ** 2).mean()))
    ok = RN.with_cost(RN.runs(load(spark, data_dir, "run_log"))).where(F.col("execution_status"))
    train_means = ok.where(F.col("instance_id") % 5 != 0).groupBy("scenario").agg(F.avg("seconds").alias("m"))
    held = ok.where(F.col("instance_id") % 5 == 0).join(train_means, "scenario").toPandas()
    baseline = float(np.sqrt(((held.seconds - held.m) ** 2).mean()))
    assert len(pred) == len(held)
    assert rmse <= 0.5 * baseline


def _auc(labels, scores):
    pos, neg = scores[labels], scores[~labels]
    greater = (pos[:, None] > neg[None, :]).mean()
    ties = (pos[:, None] == neg[None, :]).mean()
    return greater + 0.5 * ties


def test_run_failure_model_ranks_failures_first(spark, data_root):
    pred = runs.run_failure_model(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert pred.failure_probability.between(0, 1).all()
    assert _auc(pred.failed.to_numpy(bool), pred.failure_probability.to_numpy()) >= 0.65


def test_setting_importance_ranks_every_setting(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    imp = runs.setting_importance(spark, data_dir).toPandas()
    n_settings = load(spark, data_dir, "param_domains").count()
    for _, group in imp.groupby("scenario"):
        assert sorted(group["rank"]) == list(range(1, n_settings + 1))
        assert abs(group.importance.sum() - 1.0) < 1e-6

"""Deenrollment risk model: held-out accounts never train it, it is saved, and it ranks held-out rows well."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from opsreports.plans import risk
from opsreports.sources import Tables


def _population(spark, folder):
    t = Tables(spark, folder)
    return risk.risk_population(t.set_headers, t.set_lines, t.subscriber_accounts, t.agents)


def test_held_out_labels_do_not_change_the_model(spark, sf001, scratch):
    pop = _population(spark, sf001).cache()
    flipped = pop.withColumn("label", F.when(risk.held_out(), 1.0 - F.col("label")).otherwise(F.col("label")))
    a = risk.train_risk_model(pop, os.path.join(scratch, "a"))
    b = risk.train_risk_model(flipped, os.path.join(scratch, "b"))
    sa = {r.account_id: r.score for r in risk.score_accounts(a, pop).collect()}
    sb = {r.account_id: r.score for r in risk.score_accounts(b, pop).collect()}
    assert sa.keys() == sb.keys() and all(abs(sa[k] - sb[k]) < 1e-9 for k in sa)
    reloaded = PipelineModel.load(os.path.join(scratch, "a"))
    sr = {r.account_id: r.score for r in risk.score_accounts(reloaded, pop).collect()}
    assert all(abs(sa[k] - sr[k]) < 1e-9 for k in sa)


def test_scores_cover_the_population_and_rank_held_out_rows(spark, sf01, scratch):
    scores = risk.deenroll_risk_scores_job(spark, sf01, model_path=os.path.join(scratch, "model"))
    pop = _population(spark, sf01)
    assert scores.count() == pop.count() == pop.select("tenant", "account_id").distinct().count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    held = scores.join(pop.select("tenant", "account_id", "label"), ["tenant", "account_id"]).where(
        F.col("label").isNotNull() & risk.held_out())
    assert held.count() >= 2000
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc >= 0.62

"""Deenrollment risk: score each subscriber account of the latest reporting sets.

The population is one row per (tenant, account) of each tenant's newest
completed reporting set (the row with the highest ``set_line_id``).  The label
is 1 for ``DEENROLLED``, 0 for ``ACTIVE`` and missing otherwise; it is never a
feature.  Features describe the line (type, program status, error code,
tribal flag, state, cancel and denial markers, age at the snapshot), the
account (days since each kind of use, missing-use flags, age at activation)
and the enrolling agent (status, class).

A Spark ML pipeline (string indexing, one-hot encoding, vector assembly and
logistic regression) is fitted on labeled rows outside the hold-out (accounts
whose id is divisible by 5 are held out), saved, and applied to the whole
population.  Training and scoring run on the executors; nothing is collected.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.operators.reporting_sets import latest_set_lines
from opsreports.session import checkpoint_dir
from opsreports.sources import Tables

NOT_CANCELLED = "1969-12-31"
HOLD_OUT_MODULUS = 5
CATEGORICAL = ["line_type", "program_status", "error_code", "tribal_flag", "state", "agent_status", "agent_class",
               "tenant"]
NUMERIC = ["line_age_days", "call_gap_days", "data_gap_days", "text_gap_days", "no_call", "no_data", "no_text",
           "account_age_at_activation", "cancelled", "denied", "cancel_gap_days"]


def risk_population(headers: DataFrame, lines: DataFrame, accounts: DataFrame, agents: DataFrame) -> DataFrame:
    """One feature row per (tenant, account) of the latest sets, with its label (NULL when unlabeled)."""
    rows = latest_set_lines(headers, lines, "account_id", "agent_id", "agent_class", "line_type", "activated_ts",
                            "customer_status", "program_status", "error_code", "state", "tribal_flag",
                            "cancel_date", "denied_ts")
    latest = Window.partitionBy("tenant", "account_id").orderBy(F.col("set_line_id").desc())
    rows = rows.withColumn("rn", F.row_number().over(latest)).where(F.col("rn") == 1).drop("rn")
    snap = headers.select("set_id", F.col("created_ts").alias("snapshot_ts"))
    acct = accounts.select("account_id", F.col("created_ts").alias("account_created"), "last_call_ts",
                           "last_data_ts", "last_text_ts")
    ag = agents.select("agent_id", F.col("status").alias("agent_status"))
    joined = (rows.join(F.broadcast(snap), "set_id", "left").join(acct, "account_id", "left")
              .join(ag, "agent_id", "left"))

    def gap(c):
        return F.datediff(F.col("snapshot_ts"), F.col(c)).cast("double")

    cancelled = F.col("cancel_date").isNotNull() & (F.col("cancel_date") != F.lit(NOT_CANCELLED).cast("date"))
    label = (F.when(F.col("customer_status") == "DEENROLLED", 1.0)
             .when(F.col("customer_status") == "ACTIVE", 0.0))
    out = joined.select(
        "tenant", "account_id", label.alias("label"),
        *[_category(c) for c in CATEGORICAL if c != "tenant"],
        F.coalesce(gap("activated_ts"), F.lit(-1.0)).alias("line_age_days"),
        F.coalesce(gap("last_call_ts"), F.lit(-1.0)).alias("call_gap_days"),
        F.coalesce(gap("last_data_ts"), F.lit(-1.0)).alias("data_gap_days"),
        F.coalesce(gap("last_text_ts"), F.lit(-1.0)).alias("text_gap_days"),
        F.col("last_call_ts").isNull().cast("double").alias("no_call"),
        F.col("last_data_ts").isNull().cast("double").alias("no_data"),
        F.col("last_text_ts").isNull().cast("double").alias("no_text"),
        F.coalesce(F.datediff("activated_ts", "account_created").cast("double"), F.lit(0.0))
        .alias("account_age_at_activation"),
        cancelled.cast("double").alias("cancelled"),
        F.col("denied_ts").isNotNull().cast("double").alias("denied"),
        F.coalesce(F.when(cancelled, F.datediff(F.col("cancel_date"), F.to_date("activated_ts"))), F.lit(-1))
        .cast("double").alias("cancel_gap_days"))
    return out


def _category(c: str):
    """A category value with NULL and empty text given names of their own."""
    return F.when(F.col(c).isNull(), "<null>").when(F.col(c) == "", "<empty>").otherwise(F.col(c)).alias(c)


def held_out(account_id="account_id"):
    return (F.col(account_id) % HOLD_OUT_MODULUS) == 0


def risk_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=idx + [enc, vec, lr])


def train_risk_model(population: DataFrame, model_path: str) -> PipelineModel:
    """Fit the pipeline on labeled rows outside the hold-out and save it at ``model_path``."""
    train = population.where(F.col("label").isNotNull() & ~held_out())
    model = risk_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    return model


def score_accounts(model: PipelineModel, population: DataFrame) -> DataFrame:
    """(tenant, account_id, score): the model's probability that the account is deenrolled."""
    scored = model.transform(population)
    return scored.select("tenant", "account_id", vector_to_array("probability")[1].cast("double").alias("score"))


def deenroll_risk_scores(t: Tables, model_path: str) -> DataFrame:
    population = risk_population(t.set_headers, t.set_lines, t.subscriber_accounts, t.agents)
    population = population.checkpoint(eager=True)
    model = train_risk_model(population, model_path)
    return score_accounts(model, population)


def deenroll_risk_scores_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the data in ``data_dir``, save the model (to ``model_path``) and score every account."""
    checkpoint_dir(spark)
    model_path = model_path or os.path.join(checkpoint_dir(spark), "models", f"deenroll-{uuid.uuid4().hex}")
    return deenroll_risk_scores(Tables(spark, data_dir), model_path)

"""Submitted lines that the program did not accept, as a worklist for correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.operators.reporting_sets import completed, only_sets
from opsreports.plans.cohorts import PASSED_FILE_TYPE
from opsreports.plans.subscribers import LIFELINE
from opsreports.sources import Tables


def unpassed_submissions(headers: DataFrame, lines: DataFrame, responses: DataFrame, response_lines: DataFrame) -> DataFrame:
    """Lifeline lines of completed submissions that no response of their month has passed.

    One row per tenant, month and account, however often it was submitted; its set and
    error code are those of the newest submitted row.  ``outcome`` is ``FAILED`` when the
    program answered and ``NOT_ANSWERED`` when it did not.  Months without a first
    response (revision ``'0'``) are left out, and a later revision that passes an account
    takes it off the list.
    """
    key = ["tenant", "activity_month"]
    answered = responses.where(F.col("revision") == "0").select(*key).distinct()
    # Both header tables hold a few rows per month.
    sets = completed(headers, "SUBMISSION").select("set_id", *key).join(F.broadcast(answered), key, "left_semi")
    submitted = (only_sets(lines, sets).where(F.col("line_type") == LIFELINE)
                 .select("set_id", "account_id", "set_line_id", "error_code").join(F.broadcast(sets), "set_id")
                 .groupBy(*key, "account_id").agg(F.max(F.struct("set_line_id", "set_id", "error_code")).alias("line")))
    answers = (response_lines.where(F.col("file_type") == PASSED_FILE_TYPE).groupBy(*key, "account_id")
               .agg(F.coalesce(F.bool_or(F.col("passed_edits") == "Y"), F.lit(False)).alias("passed")))
    return (submitted.join(answers, [*key, "account_id"], "left").where(~F.coalesce("passed", F.lit(False)))
            .select(*key, "account_id", F.when(F.col("passed").isNull(), "NOT_ANSWERED").otherwise("FAILED").alias("outcome"),
                    "line.set_id", "line.error_code"))


def unpassed_submissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return unpassed_submissions(t.set_headers, t.set_lines, t.responses, t.response_lines)

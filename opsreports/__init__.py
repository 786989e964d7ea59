"""Operational reporting on Spark.

Daily sales and return rates by customer, route and vendor; warehouse
cycle-count coverage, variance and pace; and subscriber analytics
(sales-agent scorecards, cohort retention, line tenure).  Every report is a
function from DataFrames to a lazy DataFrame built from built-in Spark
expressions, plus a job function ``(spark, data_dir)`` that loads the input
tables from a folder of Parquet files and applies the default business rules.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

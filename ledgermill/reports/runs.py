"""Run history derived from the ETL log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, regexp_extract, when

from ledgermill.schemas import ETL_LOG
from ledgermill.sources.books import open_data_source
from ledgermill.sources.etl_log import is_error

# Matches the prefix of a job step's log message, capturing the run ID, table and step.
STEP_PATTERN = r"\Arun=([0-9]{1,18}) table=([a-z0-9_]+) step=([a-z]+)"


def etl_run_summary(spark: SparkSession, path: str) -> DataFrame:
    """Summarize attempts, errors, start and end times, and status (done, failed or unfinished) per run and table."""
    log = open_data_source(spark, path).read(ETL_LOG)
    run_id, table_name, step = (
        regexp_extract("message", STEP_PATTERN, group) for group in (1, 2, 3)
    )
    steps = log.where(col("message").rlike(STEP_PATTERN)).withColumns(
        {"run_id": run_id.cast("long"), "table_name": table_name, "step": step}
    )

    def is_last_step(step_name: str):
        return F.max(when(col("step") == step_name, col("id"))) == F.max("id")

    return steps.groupBy("run_id", "table_name").agg(
        count(lit(1)).alias("n_messages"),
        count_if(col("step") == "start").alias("n_attempts"),
        count_if(is_error(col("severity"))).alias("n_errors"),
        F.min("log_time").alias("started_at"),
        F.max("log_time").alias("ended_at"),
        when(is_last_step("done"), "done")
        .when(is_last_step("failed"), "failed")
        .otherwise("unfinished")
        .alias("status"),
    )

"""Jobs that explain connection failures from the validated events of the monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.operators.odds import categorical_odds
from linkwatch.plans.monitor_jobs import events

DRIVERS = ["ct_code", "app_version", "ext_is_appa", "ext_server_type", "ext_svrip_status", "province", "isp"]


def failure_drivers(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    """How much each client, server and location attribute multiplies the odds of a failed connection."""
    failed = F.when(F.col("action_code") == "msg_server_fail", 1).when(F.col("action_code") == "msg_server_con", 0)
    return categorical_odds(events(spark, tables_dir).withColumn("failed", failed), DRIVERS, "failed", reg)

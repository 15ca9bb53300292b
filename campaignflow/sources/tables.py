"""Read the engine's input tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` under the folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Input tables of the campaign system.
TABLES = (
    "incentive_elements", "collaterals", "campaign_packages", "coupon_codes",
    "campaign_leads", "campaign_runs", "coupon_reservations", "planned_outputs",
    "email_responses", "contacts", "prepared_messages", "lead_extract_lines",
    "users", "follow_up_runs", "lead_history", "response_queue",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table (scan_table)."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).coupon_codes`` reads on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

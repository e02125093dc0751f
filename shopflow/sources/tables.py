"""Readers for the warehouse tables, each with its declared schema.

A warehouse root holds one Parquet dataset per table, ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_visit_action")


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_info")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_info")


def cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_info")


def tasks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "analysis_task")


def ad_click_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_click_log")

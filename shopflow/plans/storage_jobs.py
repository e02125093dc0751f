"""Storage reports over a warehouse root, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.config import configure, fresh_dir
from shopflow.operators import ingest
from shopflow.sources import files, tables


def export_actions_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed actions as JSON lines partitioned by date into a fresh folder and read them back."""
    actions = ingest.ingest_actions(tables.raw_actions(configure(spark), root))
    out = out or f"{fresh_dir(spark, 'actions-json')}/actions"
    files.write_actions_json(actions, out)
    return files.read_actions_json(spark, out)

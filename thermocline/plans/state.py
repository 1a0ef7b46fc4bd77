"""Jobs over per-sensor map-state operation logs (``state_ops``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline.operators.mapstate import final_maps
from thermocline.sources.tables import read_table

OP_COLUMNS = ["op_seq", "sensor", "op", "entry_key", "entry_value"]


def keyed_map_state(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's final map after all put / remove / clear operations."""
    return final_maps(read_table(spark, base, "state_ops", OP_COLUMNS))

"""Jobs over property text edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import edits as E
from ..session import new_output_dir
from ..sources.store import CatalogStore, write_once
from ..sources.tables import Catalog, read_table


def type_text_properties(spark: SparkSession, folder: str) -> DataFrame:
    return E.type_text_properties(read_table(spark, folder, "property_edits")).select(
        "edit_id", "reject", "key", "type", "value_long", "value_double", "value_bool", "value_string")


def split_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return E.split_hierarchy(read_table(spark, folder, "property_edits"))


def append_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Append a version for every edit request to the stored ones and show what was added."""
    store = CatalogStore(new_output_dir(spark, "append_versions"), Catalog.read(spark, folder))
    typed = E.type_text_properties(read_table(spark, folder, "property_edits"))
    new = write_once(E.edit_versions(typed, store.base.metrics, store.base.metric_versions),
                     f"{store.work('edits')}/versions")
    store.append("metric_versions", new, "edits")
    numbers = new.select("version_id", "version_no")
    return store.read().metric_versions.join(numbers, "version_id").select(
        "metric_id", "version_no", "changed_at", "changed_by", "diff")


# Reference SQL (DuckDB, over views named after the tables) for
# split_hierarchy with its default gap values; tests compare the job with it.
SPLIT_HIERARCHY_SQL = """
WITH s AS (SELECT edit_id, list_filter(string_split(metric_path, '/'), lambda x: x <> '') AS seg FROM property_edits),
d AS (SELECT edit_id, seg, len(seg) AS n, seg[1:len(seg) - 1] AS dev FROM s)
SELECT edit_id, n < 2 AS reject,
       CASE WHEN n >= 2 THEN dev[1] END AS group_id,
       CASE WHEN n >= 2 THEN coalesce(dev[2], 'TestCountry') END AS country,
       CASE WHEN n >= 2 THEN coalesce(dev[3], 'TestBU') END AS business_unit,
       CASE WHEN n >= 2 THEN coalesce(dev[4], 'TestPlant') END AS plant,
       CASE WHEN n >= 2 THEN CASE WHEN len(dev) >= 2 THEN dev[len(dev) - 1] ELSE dev[1] || '-edge' END END AS edge,
       CASE WHEN n >= 2 THEN dev[len(dev)] END AS device,
       CASE WHEN n >= 2 THEN array_to_string(dev, '/') END AS device_path,
       CASE WHEN n >= 2 THEN seg[n] END AS metric_name
FROM d
"""

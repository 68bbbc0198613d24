"""The stored catalog: what a load may touch, and what a repeated load must not change."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from tagloom.session import new_output_dir
from tagloom.sources.store import CatalogStore
from tagloom.sources.tables import Catalog, read_table


def files(store):
    """Every data file of the tables with its time of writing."""
    found = glob.glob(f"{store.root}/[a-z]*/*/*.parquet")
    return {os.path.relpath(f, store.root): os.stat(f).st_mtime_ns for f in found}


def rows(catalog):
    return {name: sorted(map(str, df.collect())) for name, df in catalog.tables().items()}


def birth(device, value):
    """A birth made up for the test."""
    body = ('{"metrics": [{"name": "speed", "longValue": "1", "properties": {"keys": ["limit"], '
            f'"values": [{{"intValue": {value}}}]}}}}]}}')
    return F.lit(device).alias("device"), F.lit(body).alias("body")


def test_buckets_hold_each_row_once(spark, small):
    store = CatalogStore(new_output_dir(spark, "test_store"), Catalog.read(spark, small), buckets=4)
    devices = store.read().devices
    some = devices.orderBy("device_id").limit(1)
    renamed = devices.join(some.select("device_id"), "device_id", "left_semi").withColumn("plant", F.lit("New"))
    others = devices.join(some.select("device_id"), "device_id", "left_anti")
    store.overwrite("devices", others.unionByName(renamed), some)
    now = store.read().devices
    assert now.count() == devices.count() == now.select("device_id").distinct().count()
    assert now.filter("plant = 'New'").count() == 1
    assert len(os.listdir(f"{store.root}/devices")) <= 3  # one bucket, the success mark and its checksum

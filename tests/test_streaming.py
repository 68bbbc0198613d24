"""Streaming deduplication, bursts and aliases on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json
import time

import pytest

from tagloom.session import new_output_dir
from tagloom.sources.tables import SCHEMAS
from tagloom.streaming import queries as Q

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture
def plain_store(spark):
    """The state store of a session that sets none."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    chosen = spark.conf.get(name)
    yield
    assert spark.conf.get(name) == chosen
    spark.conf.set(name, before)


def _events(spark, rows):
    data = [(eid, path, v, "user", [], T0, T0 + dt.timedelta(seconds=s), lsn, 0) for eid, path, v, s, lsn in rows]
    return spark.createDataFrame(data, SCHEMAS["diff_events"])


def _until(query, condition):
    """Let a query that runs on go on until ``condition`` holds."""
    for _ in range(600):
        if condition() or query.exception():
            break
        time.sleep(0.1)
    query.stop()
    assert condition(), query.exception()


def test_alias_state_carries_over_a_restart(spark):
    from tagloom.functions.sparkplug import encode_payload

    work = new_output_dir(spark, "test_stream_aliases")
    src, sink, cp = f"{work}/source", f"{work}/sink", f"{work}/cp"
    schema = SCHEMAS["spb_messages"]
    birth = encode_payload(metrics=[{"name": "temp", "alias": 5, "int_value": 1}])
    data = encode_payload(metrics=[{"alias": 5, "int_value": 2}, {"alias": 6, "int_value": 3}])
    spark.createDataFrame([(1, T0, "spBv1.0/G/NBIRTH/E", birth)], schema).write.parquet(src)
    Q.resolve_aliases(Q.read_stream(spark, src, "spb_messages"), sink, cp).awaitTermination()
    spark.createDataFrame([(2, T0, "spBv1.0/G/DDATA/E/D", data)], schema).write.mode("append").parquet(src)
    Q.resolve_aliases(Q.read_stream(spark, src, "spb_messages"), sink, cp).awaitTermination()
    got = sorted((r.msg_id, r.pos, r.name, r.miss) for r in spark.read.parquet(sink).collect())
    assert got == [(1, 0, "temp", False), (2, 0, "temp", False), (2, 1, "alias:6", True)]

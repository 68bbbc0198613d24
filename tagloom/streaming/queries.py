"""Streaming queries: message scan, resumable change-log reader, event
deduplication, debounce, alias resolution, rebirth throttling, and the two
whole pipelines (message ingest and change sync).

Stateful steps keep their state in the checkpoint; everything else is the same
column logic the batch operators use.  Order inside a micro-batch is never assumed:
each stateful function sorts its own group by the arrival columns.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators import aliases as A, changes as CH
from ..sources.store import earlier_batches, write_once
from ..sources.tables import SCHEMAS


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream with its fixed schema; new files are new input,
    also those in folders of their own."""
    # A batch that is written again replaces its files; the stream then reads the new ones.
    reader = (spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
              .option("ignoreMissingFiles", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------------ scans
def land_messages(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Copy arriving broker messages, unchanged, to a Parquet sink (exactly once)."""
    w = messages.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _start(w.outputMode("append"), available_now)


# ------------------------------------------------------------------ aliases
ALIASES_DDL = "group_id string, edge string, device string, alias decimal(20,0), name string"


def _resolve(messages: DataFrame, write: Callable[[DataFrame, DataFrame, int], None], checkpoint: str,
             available_now: bool) -> StreamingQuery:
    """Call ``write(messages, metrics, batch_id)`` for every micro-batch, with each
    metric named as the registry stood at its message.

    A micro-batch leaves the aliases that its births define next to the checkpoint,
    keyed by scope and alias; later ones, also after a restart, start from the last
    name of each."""
    spark, registry = messages.sparkSession, f"{checkpoint}/aliases"

    def run(batch: DataFrame, number: int) -> None:
        metrics = A.topic_metrics(batch).select("msg_id", "pos", "name", "alias", *A.TOPIC_COLUMNS).persist()
        try:
            keys = [*A.SCOPE, "alias"]
            prior = earlier_batches(spark, registry, ALIASES_DDL, number).groupBy(*keys).agg(
                F.max_by("name", "batch").alias("name"))
            write(batch, A.resolve_aliases(metrics, prior), number)
            write_once(A.definitions(metrics).groupBy(*keys).agg(
                F.max_by("name", F.struct("msg_id", "pos")).alias("name")), f"{registry}/batch={number}")
        finally:
            metrics.unpersist()

    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _start(w, available_now)


def resolve_aliases(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Resolve aliases continuously; registry state survives restarts."""

    def write(_: DataFrame, metrics: DataFrame, number: int) -> None:
        write_once(metrics.select("msg_id", "pos", F.col("resolved_name").alias("name"), "miss", "group_id", "edge",
                                  "device", "alias", "received_at"), f"{sink}/batch={number}")

    return _resolve(messages, write, checkpoint, available_now)


REQUEST_DDL = "group_id string, edge string, device string, t bigint"
MISS_DDL = "group_id string, edge string, device string, received_at timestamp, t bigint"


def miss_times(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """First of the two rebirth queries: alias misses with their scope and
    time, plus one time marker (null ``t`` and scope) per micro-batch.  Markers
    carry event time into the throttle query even when no miss arrives, including
    that of messages whose topic does not parse."""

    def write(batch: DataFrame, metrics: DataFrame, number: int) -> None:
        misses = metrics.filter("miss").select(
            *A.SCOPE, "received_at", F.unix_micros("received_at").alias("t")).distinct()
        none = F.lit(None).cast("string")
        marker = batch.agg(F.max("received_at").alias("received_at")).select(
            *[none.alias(c) for c in A.SCOPE], "received_at", F.lit(None).cast("bigint").alias("t"))
        write_once(misses.unionByName(marker), f"{sink}/batch={number}")

    return _resolve(messages, write, checkpoint, available_now)


def _throttler(throttle_us: int):
    def run(keys, pdfs, state):
        """Greedy throttle for one scope in event-time order.  Miss times wait
        in state until the watermark passes them, so rows that land late (but
        within the allowed lateness) are still scanned in time order."""
        if keys[0] is None:
            for _ in pdfs:
                pass
            return
        if state.exists:
            last, pending = state.get[0], set(json.loads(state.get[1]))
        else:
            last, pending = None, set()
        for pdf in pdfs:
            pending.update(int(t) for t in pdf["t"].dropna())
        wm = state.getCurrentWatermarkMs() * 1000
        due = sorted(t for t in pending if t <= wm)
        out = []
        for t in due:
            if last is None or t - last >= throttle_us:
                last = t
                out.append(t)
        pending.difference_update(due)
        if pending or last is not None:
            state.update((last, json.dumps(sorted(pending))))
        if pending:
            state.setTimeoutTimestamp(max(min(pending) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        if out:
            g, e, d = keys
            yield pd.DataFrame({"group_id": [g] * len(out), "edge": [e] * len(out), "device": [d] * len(out),
                                "t": out})
    return run


def rebirth_requests(miss_stream: DataFrame, sink: str, checkpoint: str, throttle: int = 60,
                     lateness: int = 21600, available_now: bool = True) -> StreamingQuery:
    """Second rebirth query: throttled requests per (group, edge, device),
    written to an outbound table.  ``lateness`` bounds how late a message may
    land relative to the latest one seen."""
    wm = miss_stream.withWatermark("received_at", f"{lateness} seconds")
    emitted = wm.groupBy("group_id", "edge", "device").applyInPandasWithState(
        _throttler(throttle * 1_000_000), REQUEST_DDL, "last bigint, pending string", "append",
        GroupStateTimeout.EventTimeTimeout)
    reqs = emitted.select(
        "group_id", "edge", "device", F.timestamp_micros("t").alias("requested_at"),
        F.concat(F.lit("spBv1.0/"), F.col("group_id"), F.lit("/"), F.col("edge"), F.lit("/command/rebirth"))
        .alias("topic"))
    w = (reqs.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    return _start(w, available_now)


def read_misses(spark: SparkSession, path: str) -> DataFrame:
    """The miss-time sink of :func:`miss_times` as a stream."""
    return spark.readStream.schema(MISS_DDL).option("recursiveFileLookup", "true").parquet(path)

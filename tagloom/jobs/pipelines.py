"""Whole-pipeline jobs: message ingest, change sync and their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import paths
from ..operators import aliases as A, changes as CH, messages as M, publish as P
from ..plans import ingest as I, sync as S
from ..session import new_output_dir
from ..sources import sinks
from ..sources.messages import read_messages
from ..sources.store import CatalogStore, write_once
from ..sources.tables import Catalog, read_table, stage, table_path
from ..functions.tagid import tag_id, tag_id_struct

SEND_AT = "2026-03-16 00:00:00"


def _messages(spark, folder):
    return read_messages(spark, table_path(folder, "spb_messages"))


def gate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics ready for the catalog: accepted frame, resolved name, path, datatype."""
    out = new_output_dir(spark, "gate_metrics")
    resolved, gated = I.stages(_messages(spark, folder), out)
    return write_once(I.gate_metrics(resolved, gated).select(
        "msg_id", "pos", "device_path", F.col("resolved_name").alias("name"), "uns_path",
        F.col("catalog_datatype").alias("datatype"), "tag_id"), f"{out}/metrics")


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed messages into the stored catalog; returns its counts."""
    store = CatalogStore(new_output_dir(spark, "ingest_messages"), Catalog.read(spark, folder))
    new = I.ingest(_messages(spark, folder), store)
    from ..operators.reports import catalog_counts
    return catalog_counts(new)


def sync_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Request bodies for the whole change log; payloads landed first."""
    out = new_output_dir(spark, "sync_changes")
    reqs = S.sync(read_table(spark, folder, "change_log"), read_table(spark, folder, "metrics"),
                  read_table(spark, folder, "metric_versions"), f"{out}/diffs", at=SEND_AT)
    reqs.write.parquet(f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


def synced_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run change sync and show, per changed metric, the versions that were sent
    and the value that each property ends up with on the historian."""
    out = new_output_dir(spark, "synced_metrics")
    requests = S.sync(read_table(spark, folder, "change_log"), read_table(spark, folder, "metrics"),
                      read_table(spark, folder, "metric_versions"), f"{out}/diffs", at=SEND_AT)
    requests.write.parquet(f"{out}/requests")
    return S.synced_state(spark, f"{out}/diffs", read_table(spark, folder, "metrics"))


def dry_run_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog properties that the landed births would add or change, for review."""
    return I.dry_run(_messages(spark, folder), Catalog.read(spark, folder), new_output_dir(spark, "dry_run_messages"))


def retired_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored metrics that their device no longer declares, for review and deletion."""
    return I.retired_metrics(_messages(spark, folder), read_table(spark, folder, "devices"),
                             read_table(spark, folder, "metrics"), new_output_dir(spark, "retired_metrics"))


def write_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Audit dump of every decoded frame, one JSON line per frame by topic."""
    return spark.read.text(dump_frames(spark, folder)).select("topic_slug", "value")


def frame_dump_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write the frame dump, read it back and count what it holds per topic."""
    return sinks.count_frames(spark, dump_frames(spark, folder))


def dump_frames(spark: SparkSession, folder: str) -> str:
    """The folder that the frames were written to.

    Only names travel through alias and path lookups.  Values and properties stay in
    the arrays of their message and meet the names there, by position."""
    parsed = M.parse_topics(_messages(spark, folder)).filter(F.col("reject_reason").isNull())
    out, scope = new_output_dir(spark, "write_frames"), ("group_id", "edge", "device")
    dec = stage(M.decode_chunks(parsed, keep=(*A.TOPIC_COLUMNS, "topic")).filter("ok"), f"{out}/decoded")
    used = M.metric_rows(dec, *A.TOPIC_COLUMNS).select("msg_id", "pos", "name", "alias", *A.TOPIC_COLUMNS)
    named = stage(A.resolve_aliases(used).select("msg_id", "pos", *scope, "resolved_name"), f"{out}/names")
    path = paths.metric_path(*map(F.col, scope), F.col("resolved_name"))
    names = M.derive_once(named, (*scope, "resolved_name"), uns_path=path, tag_id=tag_id(F.col("uns_path"))).groupBy(
        "msg_id").agg(F.array_sort(F.collect_list(F.struct("pos", "resolved_name", "uns_path", "tag_id"))).alias("names"))
    heads = M.derive_once(dec.filter("chunk = 0").select("msg_id", "topic", *scope), scope,
                          device_uns_path=paths.device_path(*map(F.col, scope))).drop(*scope)
    whole = dec.groupBy("msg_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "metrics"))).alias("chunks"))

    def metric(m, i):
        name = F.get("names", i)
        return F.struct(
            name["resolved_name"].alias("name"), m["value_kind"].alias("value_kind"),
            m["value_long"].cast("string").alias("value_long"), m["value_double"].alias("value_double"),
            m["value_bool"].alias("value_bool"), m["value_string"].alias("value_string"),
            F.base64(m["value_bytes"]).alias("value_bytes"), m["datatype"].alias("datatype"),
            m["ts_ms"].cast("string").alias("ts"), name["uns_path"].alias("uns_path"), name["tag_id"].alias("tag_id"),
            m["prop_keys"].alias("property_keys"), m["prop_values"].alias("property_values"),
            m["dataset"].alias("dataset"))

    frames = whole.join(heads, "msg_id").join(names, "msg_id", "left").select(
        "msg_id", "topic", "device_uns_path",
        F.when(F.col("names").isNotNull(), F.transform(F.flatten("chunks.metrics"), metric)).alias("metrics"))
    sinks.write_frames(frames, f"{out}/frames")
    return f"{out}/frames"


def write_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Every debounced diff payload landed as a JSON line before delivery."""
    payloads = CH.build_diff_payloads(CH.dedupe_events(read_table(spark, folder, "diff_events")))
    out = new_output_dir(spark, "write_diffs")
    sinks.write_diffs(payloads, out)
    return spark.read.text(out)


def _registry(spark, folder):
    return A.build_alias_registry(A.topic_metrics(_messages(spark, folder)))


def export_aliases(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_dir(spark, "export_aliases")
    sinks.export_aliases(_registry(spark, folder), out)
    return spark.read.text(out).select(F.from_json("value", "map<string,string>").alias("m")).select(
        F.explode("m").alias("scope", "doc"))


def import_aliases(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_dir(spark, "import_aliases")
    sinks.export_aliases(_registry(spark, folder), out)
    return sinks.import_aliases(spark, out)


def read_change_log_resume(spark: SparkSession, folder: str, after_lsn=None) -> DataFrame:
    return sinks.read_change_log(read_table(spark, folder, "change_log"), after_lsn)


def sync_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Totals across the sync stages, one row per measure."""
    out = new_output_dir(spark, "sync_stats")
    log = read_table(spark, folder, "change_log")
    # Several totals need these, and each log is decoded once.
    dec = write_once(CH.decode_changes(log).select("reject"), f"{out}/changes")
    diffs = write_once(P.normalize_diffs(read_table(spark, folder, "diff_payloads")).select(
        "payload_id", "writer", "uns_path", "reject_reason"), f"{out}/diffs")
    events = read_table(spark, folder, "diff_events")
    outcomes = read_table(spark, folder, "send_outcomes").distinct()
    batches = write_once(P.assign_batches(diffs), f"{out}/batches")
    routed = write_once(P.route_outcomes(outcomes, batches), f"{out}/outcomes")
    ent = diffs.filter(F.col("reject_reason").isNull()).select(tag_id_struct(F.col("uns_path"))["escapes"]
                                                               .alias("e"))
    parts = [
        ("records", log.select("lsn").distinct().agg(F.count("*"))),
        ("changes", dec.filter(~F.col("reject")).agg(F.count("*"))),
        ("decode_errors", dec.filter(F.col("reject")).agg(F.count("*"))),
        ("events", events.agg(F.count("*"))),
        ("duplicate_events", events.agg(F.count("*") - F.countDistinct("event_id"))),
        ("payloads", diffs.agg(F.count("*"))),
        ("payload_errors", diffs.filter(F.col("reject_reason").isNotNull()).agg(F.count("*"))),
        ("requests", routed.agg(F.count("*"))),
        ("retries", outcomes.agg(F.count_if(F.col("attempt") > 1))),
        ("successes", routed.join(batches, ["lane", "batch_no"]).filter(F.col("status") == "delivered")
         .agg(F.count("*"))),
        ("failures", routed.agg(F.count_if(F.col("status") == "dead"))),
        ("dead_letters", routed.agg(F.sum("dead_diffs"))),
        ("escapes", ent.agg(F.sum("e"))),
        ("collisions", CH.tag_collisions(events).agg(F.sum("collisions"))),
    ]
    res = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("measure"), F.coalesce(F.col(df.columns[0]), F.lit(0)).cast("bigint")
                        .alias("value"))
        res = row if res is None else res.unionByName(row)
    return res


# Reference SQL (DuckDB, over views named after the tables) for the change
# log read from the start; tests compare the job with it.
READ_CHANGE_LOG_RESUME_SQL = """
SELECT lsn, printf('%X/%X', lsn >> 32, lsn & 4294967295) AS lsn_text, any_value(commit_ts) AS commit_ts,
       any_value(data) AS data
FROM change_log GROUP BY lsn
"""

"""Fixed schemas of the landed tables and readers that never infer them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHANGES_DDL = "array<struct<key:string,json:string>>"

SCHEMAS = {
    "spb_messages": "msg_id bigint, received_at timestamp, topic string, payload binary",
    "birth_json": ("file_id bigint, group_id string, edge string, device string, country string, "
                   "business_unit string, plant string, landed_at timestamp, body string"),
    "devices": ("device_id bigint, group_id string, country string, business_unit string, plant string, "
                "edge string, device string, uns_path string, created_at timestamp, updated_at timestamp"),
    "metrics": ("metric_id bigint, device_id bigint, name string, uns_path string, tag_id string, "
                "datatype string, created_at timestamp, updated_at timestamp"),
    "metric_properties": ("metric_id bigint, key string, type string, value_int int, value_long bigint, "
                          "value_float float, value_double double, value_string string, value_bool boolean, "
                          "updated_at timestamp"),
    "metric_versions": "version_id bigint, metric_id bigint, changed_at timestamp, changed_by string, diff string",
    "metric_path_lineage": ("lineage_id bigint, metric_id bigint, old_uns_path string, new_uns_path string, "
                            "changed_at timestamp"),
    "change_log": "lsn bigint, data binary, commit_ts timestamp",
    "diff_events": (f"event_id string, uns_path string, version bigint, actor string, changes {CHANGES_DDL}, "
                    "changed_at timestamp, arrived_at timestamp, lsn bigint, pos int"),
    "diff_payloads": "payload_id bigint, writer int, written_at timestamp, body string",
    "send_outcomes": ("lane int, batch_no bigint, attempt int, http_status int, error_kind string, "
                      "message string, finished_at timestamp"),
    "property_edits": ("edit_id bigint, requested_at timestamp, requested_by string, metric_path string, "
                       "pair string"),
    "request_bodies": "request_id bigint, lane int, created_at timestamp, body string",
    "request_diffs": "request_id bigint, diff_id bigint, tag_id string, queued_at timestamp",
    "request_attempts": ("request_id bigint, attempt int, http_status int, error_kind string, message string, "
                         "finished_at timestamp"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table as a file stream (new files are new input)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(folder, name))


def stage(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write an intermediate result once and read it back.

    Later steps that use the result several times then scan Parquet instead
    of recomputing its plan, and the written table (in the shared work
    folder) cuts the lineage, so a lost executor never replays the steps
    before it."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


class Catalog:
    """The five stored catalog tables."""

    TABLES = ("devices", "metrics", "metric_properties", "metric_versions", "metric_path_lineage")

    def __init__(self, devices, metrics, metric_properties, metric_versions, metric_path_lineage):
        self.devices = devices
        self.metrics = metrics
        self.metric_properties = metric_properties
        self.metric_versions = metric_versions
        self.metric_path_lineage = metric_path_lineage

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Catalog":
        return cls(*(read_table(spark, folder, t) for t in cls.TABLES))

    def tables(self) -> dict:
        return {t: getattr(self, t) for t in self.TABLES}

    def write(self, folder: str, mode: str = "errorifexists") -> "Catalog":
        """Write every table below ``folder`` and return the catalog read back."""
        spark = self.devices.sparkSession
        for name, df in self.tables().items():
            df.write.mode(mode).parquet(table_path(folder, name))
        return Catalog.read(spark, folder)

"""The stored catalog as tables that a load changes in place.

Devices, metrics, properties and alias definitions are split into buckets by a
hash of their key.  A load overwrites only buckets with a changed row.  Versions
and renames are appended, one folder per batch, and never written again.

Each batch first writes what it found out to its own work folder and only then
changes the tables.  A batch that is run again after a stop takes its results
from there: it applies them a second time, which changes nothing, rather than
merging into tables that it may have half changed already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .tables import SCHEMAS, Catalog

KEYS = {"devices": ("device_id",), "metrics": ("metric_id",), "metric_properties": ("metric_id",),
        "aliases": ("group_id", "edge", "alias")}
ALIASES = ("group_id string, edge string, device string, alias decimal(20,0), name string, datatype bigint, "
           "msg_id bigint, props string")


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to its own folder, unless an earlier run finished doing so, and
    read it back."""
    spark = df.sparkSession
    if not _exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def earlier_batches(spark: SparkSession, path: str, schema: str, number: int) -> DataFrame:
    """What ``write_once`` left in the folders ``batch=0``, ``batch=1``, ... of ``path``
    before batch ``number``, with the number of its batch."""
    schema = f"{schema}, batch int"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).filter(F.col("batch") < number)


class CatalogStore:
    """A catalog below ``root`` that starts as ``base``.  Buckets of ``base`` are
    read where they are until a load changes them."""

    def __init__(self, root: str, base: Catalog, buckets: int = 64) -> None:
        self.root, self.base, self.buckets = root.rstrip("/"), base, buckets
        self.spark = base.devices.sparkSession

    def work(self, batch: str) -> str:
        """The folder for what a batch finds out before it changes any table."""
        return f"{self.root}/_work/{batch}"

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.hash(*KEYS[name]), F.lit(self.buckets))

    def _changed_buckets(self, name: str) -> list[int]:
        """Buckets that have been written below ``root`` (a listing of folders)."""
        path = f"{self.root}/{name}"
        if not _exists(self.spark, path):
            return []
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        system = hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = (status.getPath().getName() for status in system.listStatus(hadoop))
        return sorted(int(n.partition("=")[2]) for n in names if n.startswith("bucket="))

    def _table(self, name: str, schema: str, base: DataFrame | None) -> DataFrame | None:
        written = self._changed_buckets(name)
        if not written:
            return base
        own = self.spark.read.schema(f"{schema}, bucket int").parquet(f"{self.root}/{name}").drop("bucket")
        if base is None or len(written) == self.buckets:
            return own
        return base.filter(~self._bucket(name).isin(written)).unionByName(own)

    def _log(self, name: str) -> DataFrame:
        base, path = getattr(self.base, name), f"{self.root}/{name}"
        if not _exists(self.spark, path):
            return base
        return base.unionByName(
            self.spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(path))

    def read(self) -> Catalog:
        """The catalog as it is now."""
        tables = [self._table(name, SCHEMAS[name], getattr(self.base, name)) if name in KEYS else self._log(name)
                  for name in Catalog.TABLES]
        return Catalog(*tables)

    def aliases(self) -> DataFrame | None:
        """Alias definitions left by earlier batches."""
        return self._table("aliases", ALIASES, None)

    def overwrite(self, name: str, rows: DataFrame, changed: DataFrame) -> None:
        """Write the buckets of table ``rows`` that hold a key of ``changed``."""
        # At most one number per bucket.
        touched = [r[0] for r in changed.select(self._bucket(name)).distinct().collect()]
        if touched:
            (rows.withColumn("bucket", self._bucket(name)).filter(F.col("bucket").isin(touched))
             .hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(f"{self.root}/{name}"))

    def append(self, name: str, rows: DataFrame, batch: str) -> None:
        """Add a batch's rows to a log; a batch that was added before adds nothing."""
        columns = [c for c in rows.columns if c in getattr(self.base, name).columns]
        write_once(rows.select(*columns), f"{self.root}/{name}/batch={batch}")

    def define_aliases(self, definitions: DataFrame, batch: str) -> None:
        """Put a batch's alias definitions in place of older ones of the same scope and alias."""
        new = write_once(definitions.select(*[c.split()[0] for c in ALIASES.split(", ")]),
                         f"{self.work(batch)}/aliases")
        old, keys = self.aliases(), ["group_id", "edge", "device", "alias"]
        rows = new
        if old is not None:
            same = [old[k].eqNullSafe(new[k]) for k in keys]
            rows = new.unionByName(old.join(new, same, "left_anti"))
        self.overwrite("aliases", write_once(rows, f"{self.work(batch)}/all_aliases"), new)

"""Tables on Parquet that later loads extend.

Growing tables are divided by a hash of their key: ``KeyedTable`` only gains rows,
``ReplacedTable`` rewrites the parts that a load touches. ``VersionedTable`` is for
tables that are rewritten as a whole: each write goes to a new version folder, and
readers take the newest complete one (a folder with the writer's ``_SUCCESS``
marker), so they see the old or the new version, never a mix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.session import materialize
from alertlens.sources.alerts import first_per_key

VERSION_PREFIX = "version="


class VersionedTable:
    """A table whose every write is a new complete version. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        path, fs = self._fs()
        if not fs.exists(path):
            return []
        jvm = self.spark.sparkContext._jvm
        done = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    done.append(int(name[len(VERSION_PREFIX):]))
        return sorted(done)

    def version_path(self, number: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{number:06d}"

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return self.spark.read.parquet(self.version_path(versions[-1]))

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it read back."""
        versions = self.versions()
        number = (versions[-1] + 1) if versions else 1
        path = self.version_path(number)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


class KeyedTable:
    """Rows that are stored once per key, the first writer winning.

    The table is bucketed by its key, so neither a load that looks for stored keys
    nor a join on the key shuffles what is stored. The number of buckets is part of
    the path, as files of another number wouldn't fit in.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, buckets: int | None = None):
        self.spark, self.key = spark, key
        path, buckets = _divided(spark, root, "buckets", buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        self.name = f"alertlens_{hashlib.md5(path.encode()).hexdigest()}"
        # The catalog may forget the table when the session ends; its files stay.
        spark.sql(
            f"create table if not exists {self.name} ({schema}) using parquet "
            f"clustered by ({key}) sorted by ({key}) into {buckets} buckets location '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def missing(self, incoming: DataFrame) -> DataFrame:
        """Rows of ``incoming`` whose keys aren't stored."""
        return incoming.join(self.read().select(self.key), self.key, "left_anti")

    def insert_if_absent(self, incoming: DataFrame, order: list) -> None:
        """Add the first row in ``order`` of each key that isn't stored yet; never change stored rows.

        A load that stopped halfway can be repeated: it adds what is missing.
        """
        new = self.missing(first_per_key(incoming, [self.key], order))
        new.select(self.read().columns).write.insertInto(self.name)


class ReplacedTable:
    """Rows that later ones with the same key replace.

    The table is partitioned by a hash of the key, and a load only rewrites the
    partitions that its keys fall into. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, parts: int = 64):
        self.spark, self.key, self.schema = spark, key, schema
        self.path, self.parts = _divided(spark, root, "parts", parts)

    def exists(self) -> bool:
        return any(_folders(self.spark, self.path))

    def read(self) -> DataFrame:
        return self._stored().drop("part")

    def _stored(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], f"{self.schema}, part int")
        return self.spark.read.schema(f"{self.schema}, part int").parquet(self.path)

    def upsert(self, incoming: DataFrame) -> None:
        """Replace whole rows on a key match and insert the rest. ``incoming`` has one row per key."""
        part = F.pmod(F.hash(self.key), F.lit(self.parts)).cast("int")
        rows = materialize(incoming.withColumn("part", part), "upsert")
        if self.exists():
            touched = [r["part"] for r in rows.select("part").distinct().collect()]  # at most as many as there are parts
            stored = self._stored().where(F.col("part").isin(touched))
            # The partitions can't be read while they are replaced.
            rows = materialize(stored.join(rows.select(self.key), self.key, "left_anti").unionByName(rows), "upsert")
        rows.write.partitionBy("part").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)


def _folders(spark: SparkSession, path: str) -> list[str]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()] if fs.exists(folder) else []


def _divided(spark: SparkSession, root: str, label: str, wanted: int) -> tuple[str, int]:
    """The folder under ``root`` that says into how many parts the table is divided, and this number."""
    for name in _folders(spark, root):
        if name.startswith(f"{label}-"):
            return f"{root.rstrip('/')}/{name}", int(name.rsplit("-", 1)[1])
    return f"{root.rstrip('/')}/{label}-{wanted}", wanted


def upsert_merge(target: DataFrame, incoming: DataFrame, key: list[str], defaults: dict | None = None) -> DataFrame:
    """Overwrite only the fields the incoming batch carries, keeping an explicit NULL.

    A key only in the batch is inserted; its other fields take ``defaults``
    (column expressions) or NULL. Arrays are replaced, not unioned.
    """
    defaults = defaults or {}
    inc_fields = [c for c in incoming.columns if c not in key]
    t = target.withColumn("_in_target", F.lit(True))
    i = incoming.select(*key, *[F.col(c).alias(f"_new_{c}") for c in inc_fields]).withColumn("_in_batch", F.lit(True))
    j = t.join(i, key, "full_outer")
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in inc_fields:
            cols.append(F.when(F.col("_in_batch").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            fill = defaults.get(c)
            if fill is None:
                cols.append(F.col(c))
            else:
                cols.append(F.when(F.col("_in_target").isNull(), fill).otherwise(F.col(c)).alias(c))
    return j.select(*cols)

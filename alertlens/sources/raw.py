"""Readers of the landed exports. Each table is one Parquet dataset under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlens.session import prepare

# Declared schemas of the landed tables, so no job depends on inference.
SCHEMAS = {
    "alert_exports": "_raw STRING, _time TIMESTAMP",
    "incident_pages": (
        "fetched_at TIMESTAMP, page_offset BIGINT, "
        "result ARRAY<STRUCT<number: STRING, sys_created_on: STRING, opened_at: STRING, u_json: STRING>>"
    ),
    "blocklist_feed": "identifier_type STRING, identifier STRING, description STRING",
    "reputation_responses": "name STRING, endpoint STRING, fetched_at TIMESTAMP, body STRING",
    "live_messages": "msg_id BIGINT, arrived_at TIMESTAMP, kind STRING, sha STRING, data STRING",
    "feature_cache": "name STRING, last_analysis TIMESTAMP, x_domain STRING",
    "socs": "soc STRING, customers ARRAY<STRING>",
    "suffix_rules": "rule STRING, section STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landed_version(spark: SparkSession, data_dir: str) -> tuple:
    """Size, number of files and time of change of each landed table.

    Whatever is kept for reuse is kept under this, so that results follow the
    files: new, replaced or removed ones give another version.
    """
    found = []
    for name in sorted(SCHEMAS):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            held = fs.getContentSummary(path)
            found.append((name, held.getLength(), held.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(found)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    prepare(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

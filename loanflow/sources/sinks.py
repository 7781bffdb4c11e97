"""Writers for the job outputs and readers that load them back.

CSV is written so that standard readers get text back intact: double-quote
quoting with doubled quotes inside (so the JSON flag columns survive), no
trimming of leading or trailing spaces, and timestamps with their UTC offset.
The quality report is written as one JSON document with null fields kept.

Outputs are written with Spark's commit protocol, which marks a finished
output with a ``_SUCCESS`` file; ``is_complete`` checks that marker so a rerun
can tell whole outputs from ones a stopped attempt left behind.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with the given schema."""
    return (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
            .schema(schema).csv(path))


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON object (null fields kept)."""
    (df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def read_json_document(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark output (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish_table(spark: SparkSession, df: DataFrame, name: str, root: str,
                  partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as table ``name`` so readers switch in one step.

    The rows go to a new version folder below ``root`` and become an external
    table of their own; then the view ``name`` is pointed at it with one
    catalog operation. Readers of ``name`` see the previous version or the new
    one, never a mix. Returns the version folder.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    version = f"v{stamp}_{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    versioned = f"{name}__{version}"
    writer.saveAsTable(versioned)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {versioned}")
    return path

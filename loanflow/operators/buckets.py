"""State tables in buckets, so that a batch rewrites only the buckets that it touches.

Rows are dealt to buckets by a hash of their key. Every batch writes the buckets it
changed to a folder of its own and then adds one file to the table's log, which says where
each of them now lies. The log is what counts: a stopped attempt leaves no trace in it,
and readers see a batch whole or not at all.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanflow.session import join_path
from loanflow.sources.sinks import is_complete

#: Buckets of a new table. One task writes a bucket, so take more for tables of many terabytes.
BUCKETS = 64
_LOG = "batch bigint, bucket int, folder string, buckets int, columns string"


class BucketTable:
    """The table below ``root`` as it stands when this object is made; ``batch`` is the last one applied, or None.

    With ``upto``, the table is as it stood after that batch.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = BUCKETS, upto: int | None = None):
        self.spark, self.root, self.key, self.buckets = spark, root, key, buckets
        self.batch: int | None = None
        self.folders: dict[int, str | None] = {}
        self.schema: StructType | None = None
        if is_complete(spark, join_path(root, "log")):
            log = spark.read.schema(_LOG).parquet(join_path(root, "log"))
            log = log if upto is None else log.filter(F.col("batch") <= upto)
            rows = log.groupBy("bucket").agg(F.max_by(F.struct(*log.columns), "batch").alias("last")).select("last.*").collect()
            if not rows:
                return
            newest = max(rows, key=lambda r: r.batch)
            self.batch, self.buckets = newest.batch, newest.buckets
            self.schema = StructType.fromJson(json.loads(newest.columns))
            self.folders = {r.bucket: r.folder for r in rows}

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets that the keys of ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(self.bucket().alias("bucket")).distinct().collect())

    def read(self, only: list[int] | None = None) -> DataFrame | None:
        """All rows, or those of some buckets; None before the first batch."""
        if self.schema is None:
            return None
        wanted = self.folders if only is None else only
        paths = [join_path(self.root, self.folders[b]) for b in wanted if self.folders.get(b)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, batch: int, rows: DataFrame, touched: list[int]) -> None:
        """Replace the ``touched`` buckets by ``rows``, which must hold all of their rows, as batch number ``batch``."""
        folder = f"rows/{batch:08d}-{uuid.uuid4().hex[:12]}"
        path = join_path(self.root, folder)
        (rows.withColumn("state_bucket", self.bucket()).repartition("state_bucket")
         .write.partitionBy("state_bucket").parquet(path))
        home = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = home.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(home)
        filled = {name for name in (f.getPath().getName() for f in files) if name.startswith("state_bucket=")}
        # Bucket -1 stands for the batch itself, so that one without rows is in the log too.
        entries = [(batch, b, f"{folder}/state_bucket={b}" if f"state_bucket={b}" in filled else None, self.buckets,
                    rows.schema.json()) for b in [-1, *touched]]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(join_path(self.root, "log"))

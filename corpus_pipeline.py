"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder): ``docs`` has the columns of the
documents table, ``folder`` holds the tables with labels and benchmark items. All stages
but the last return documents with the same columns. A row without a doc_id is treated as
a document of its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.llm import queries
from loanflow.llm.contamination import find_contamination
from loanflow.llm.jaccard_join import near_duplicates
from loanflow.llm.packing import pack_documents
from loanflow.llm.secrets import redact, scan_secrets
from loanflow.llm.toxicity import score_toxicity
from loanflow.operators.components import staged
from loanflow.session import work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``: the doc_id, or for rows without one a number drawn from the text, above all usual ids."""
    own = F.lit((1 << 63) - 1) - F.pmod(F.xxhash64("text"), F.lit(1 << 48))
    return docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), own))


def _texts(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_key").alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    keyed = _keyed(docs)
    labels = queries.table(spark, folder, "labels").where(~queries.held_out())
    rejected = score_toxicity(_texts(keyed), labels).where("predicted = 1").select(F.col("doc_id").alias("_key"))
    return keyed.join(rejected, "_key", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id. Of equal rows one stays."""
    keyed = _keyed(docs)
    groups = staged(near_duplicates(_texts(keyed)), work_dir(spark, "near-duplicates"), "groups")
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_key"))
    kept = keyed.join(copies, "_key", "left_anti")
    if not groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_key", "text"])
    return kept.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    keyed = _keyed(docs)
    found = find_contamination(_texts(keyed), queries.table(spark, folder, "benchmark"))
    return keyed.join(found.where("contaminated").select(F.col("doc_id").alias("_key")), "_key", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark and n_chars to match."""
    keyed = _keyed(docs)
    secrets = scan_secrets(_texts(keyed)).withColumnRenamed("doc_id", "_key")
    clean = redact(keyed, secrets, key="_key")
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all document pieces in sequences of 2048 tokens."""
    return pack_documents(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written as Parquet and read again."""
    out, docs = work_dir(spark, "corpus-pipeline"), queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), out, name)
    return docs

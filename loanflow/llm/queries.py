"""Corpus jobs over a folder of tables: each function takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.llm.byte_repeats import remove_repeated_bytes
from loanflow.llm.contamination import find_contamination
from loanflow.llm.jaccard_join import near_duplicates
from loanflow.llm.main_text import extract_main_text
from loanflow.llm.packing import pack_documents
from loanflow.llm.phrases import mine_phrases
from loanflow.llm.secrets import scan_secrets
from loanflow.llm.substrings import remove_repeats
from loanflow.llm.token_store import token_digests, write_token_store
from loanflow.llm.toxicity import score_toxicity
from loanflow.llm.vector_codes import encode_vectors
from loanflow.llm.vector_duplicates import vector_duplicates
from loanflow.llm.warc import read_archives, write_archives
from loanflow.session import join_path, work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def vocabulary(name: str) -> str:
    """Path of a tokenizer's vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in a token-id data set, from the files written."""
    manifest = write_token_store(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"),
                                 work_dir(spark, "token-store"))
    return token_digests(manifest)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the third that models are tested on, never trained."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    scores = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated 20-word windows are removed."""
    return remove_repeats(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Record of every web page in the archives written and read back."""
    manifest = write_archives(table(spark, folder, "pages"), work_dir(spark, "archives"))
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage of ten words."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, without false positives."""
    return scan_secrets(table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return vector_duplicates(table(spark, folder, "embeddings"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents."""
    return mine_phrases(table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings and what they lose."""
    return encode_vectors(table(spark, folder, "embeddings")).select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated strings of 100 bytes are removed."""
    found = remove_repeated_bytes(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")

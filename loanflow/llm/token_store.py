"""A token-id data set: concatenated id arrays with Elias-Fano document boundaries.

Each file holds documents in ascending doc_id order:

    ids of all documents (unsigned 16-bit, or 32-bit for large vocabularies, little endian)
    Elias-Fano sequence of document ends, Elias-Fano sequence of doc_id minus the smallest
    footer: place of the first sequence, smallest doc_id, rows without a doc_id, bytes per id, mark

A manifest table lists the files of committed task attempts; files of lost attempts are
never read.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.llm.elias_fano import EliasFano
from loanflow.llm.files import create, new_file, open_for_ranges
from loanflow.llm.token_ids import encoder
from loanflow.operators.components import staged

_FOOTER = "<QqQB7s"
_MARK = b"IDS-EF1"
#: Ids read from a file at a time; a longer document is read whole.
_READ_IDS = 1 << 20


def write_token_store(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id long, text string) and write the files below ``folder``.

    Every document ends with ``end_id``; a null or empty text is just that id. Rows without
    a doc_id come first. Returns the manifest: part, path, rows, n_tokens, first_token.
    """
    def write(batches):
        ids, lengths, path, out, nulls = [], [], None, None, 0
        encode = encoder(tokenizer)
        width = "<u2" if encode.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                if out is None:
                    path = new_file(folder, TaskContext.get().partitionId(), "ids")
                    out = create(path)
                for found in encode.encode(part.column(1)):
                    out.write(np.append(found, np.uint32(end_id)).astype(width).tobytes())
                    lengths.append(len(found) + 1)
                nulls += part.column(0).null_count
                ids.append(part.column(0).drop_null().to_numpy())
        if out is None:
            return
        ids, total = np.concatenate(ids), int(np.sum(lengths))
        smallest = int(ids[0]) if len(ids) else 0
        out.write(EliasFano.encode(np.cumsum(lengths)).to_bytes())
        out.write(EliasFano.encode(ids.astype(np.uint64) - np.array(smallest).astype(np.uint64)).to_bytes())
        out.write(struct.pack(_FOOTER, total * np.dtype(width).itemsize, smallest, nulls, np.dtype(width).itemsize, _MARK))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                          "path": [path], "rows": pa.array([len(lengths)], pa.int64()),
                                          "n_tokens": pa.array([total], pa.int64())})

    written = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(write, "part long, path string, rows long, n_tokens long"))
    manifest = staged(written, folder, "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return manifest.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(path: str):
    """(doc_id or None, start within the file, ids) of every document of one file, in order."""
    with open_for_ranges(path) as file:
        size, footer = file.size(), struct.calcsize(_FOOTER)
        at, smallest, nulls, width, mark = struct.unpack(_FOOTER, file.read_at(footer, size - footer))
        if mark != _MARK:
            raise ValueError(f"not a token-id file: {path}")
        tables = file.read_at(size - footer - at, at)
        ends, place = EliasFano.from_bytes(tables)
        names, _ = EliasFano.from_bytes(tables, place)
        row, start = 0, 0
        while row < ends.count:
            stops = ends.select(row, min(row + 4096, ends.count)).astype(np.int64)
            stops = stops[: max(1, int(np.searchsorted(stops, start + _READ_IDS, "right")))]
            ids = np.frombuffer(file.read_at((int(stops[-1]) - start) * width, start * width), f"<u{width}")
            known = names.select(max(row - nulls, 0), max(row + len(stops) - nulls, 0))
            doc_ids = (known + np.array(smallest).astype(np.uint64)).astype(np.int64).tolist()
            doc_ids = [None] * (len(stops) - len(doc_ids)) + doc_ids
            first = start
            for doc_id, stop in zip(doc_ids, stops.tolist()):
                yield doc_id, start, ids[start - first: stop - first]
                start = stop
            row += len(stops)


def token_digests(manifest: DataFrame) -> DataFrame:
    """Read all files back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    def read(batches):
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, start, ids in read_documents(path):
                    rows.append((doc_id, base + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    if len(rows) == 20_000:
                        yield _digest_batch(rows)
                        rows = []
                yield _digest_batch(rows)

    return (manifest.select("path", "first_token").repartition(max(1, manifest.count()))  # a task for each file
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

Byte-pair encoding never merges across the pieces that a pre-tokenizer cuts, and no piece
runs from a word into the white space behind it. So texts are cut there, each distinct
chunk is encoded once, and the ids of a text are the joined ids of its chunks: the same
ids as encoding the text in one go, at a fraction of the time. Chunks are told apart by
64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanflow.llm.words import BYTE_MULTIPLIER, BYTE_VALUES, SLAB_BYTES, WHITE_SPACE, span_hashes, text_buffers

#: Chunks and ids that a worker process keeps.
_KEPT_CHUNKS, _KEPT_IDS = 3_000_000, 20_000_000
_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE_SPACE)] = True


def _chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places in ``data`` where white space begins after other text, and where the rows begin.

    White space outside ASCII may form one piece with the spaces behind it, so there is no
    cut after it. Its last bytes follow 0xC2, or 0xE1 to 0xE3 two places before.
    """
    space = _SPACE[data]
    starts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    wide = data[starts - 1] >= 0x80
    before, lead = data[np.maximum(starts - 2, 0)], data[np.maximum(starts - 3, 0)]
    begins = np.zeros(len(data), bool)
    begins[starts[~(wide & ((before == 0xC2) | (lead >= 0xE1) & (lead <= 0xE3)))]] = True
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(begins)


class Encoder:
    """Encodes texts to ids; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.firsts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Keep the ids of new chunks; chunk number i has ids firsts[i] to firsts[i + 1]."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        places = np.arange(len(found)) + len(self.firsts) - 1
        self.firsts = np.append(self.firsts, self.firsts[-1] + np.cumsum([len(x) for x in found]))
        self.ids = np.append(self.ids, np.array([i for x in found for i in x], np.uint32))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.places = np.insert(self.hashes, at, hashes), np.insert(self.places, at, places)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, unsigned 32-bit. Null and empty texts have none."""
        offsets, data = text_buffers(texts)
        found, row = [], 0
        while row < len(texts):
            last = int(np.searchsorted(offsets, offsets[row] + SLAB_BYTES, "right")) - 1
            last = min(max(last, row + 1), len(texts))
            found += self._encode_rows(data[offsets[row]: offsets[last]], offsets[row: last + 1] - offsets[row])
            row = last
        return found

    def _encode_rows(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        if not len(data):
            return [np.zeros(0, np.uint32)] * (len(bounds) - 1)
        starts = _chunk_starts(data, bounds)
        stops = np.append(starts[1:], len(data))
        hashes, first, chunk = np.unique(span_hashes(BYTE_VALUES[data], starts, stops, BYTE_MULTIPLIER),
                                         return_index=True, return_inverse=True)
        if len(self.hashes) > _KEPT_CHUNKS or len(self.ids) > _KEPT_IDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[first[new]], stops[first[new]])])
            at = np.searchsorted(self.hashes, hashes)
        place = self.places[at][chunk]
        counts = self.firsts[place + 1] - self.firsts[place]
        ends = np.append(0, np.cumsum(counts))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.firsts[place] - ends[:-1], counts)]
        cuts = ends[np.searchsorted(starts, bounds)]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, one for each worker process."""
    return Encoder(path)

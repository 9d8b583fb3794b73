"""SentencePiece ids of whole texts by merge-type (BPE) vocabularies, and texts from ids.

Merging starts from single characters. An agenda holds every pair of neighbours
that together form a piece, best score first and leftmost first among equals; each
merge puts its new neighbours on the agenda. Pieces with a space mark inside
don't occur in such vocabularies, so texts are merged word by word, and every
worker remembers the words that it has met. The words that are new in an Arrow
batch are encoded by the sentencepiece library as well, which must agree.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tessera.session import ship_package

SPACE = "▁"
#: Characters in words that a worker remembers before it starts afresh, and those of the longest such word.
REMEMBERED, LONGEST = 12_000_000, 100
#: About how many bytes of text are worked on at once; a longer text is worked on alone.
AT_ONCE = 4_000_000
_coders: dict[bytes, MergeCoder] = {}


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: each text's piece ids with the end id, and the text that the ids stand for.

    A null text counts as empty and has the end id only. Rows of equal ``doc_id``
    each give a row. Other columns are left out, whatever their names.
    """
    ship_package(docs.sparkSession)
    model = Path(model_file).read_bytes()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encode(batches, model), "doc_id long, ids array<int>, decoded string")


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    if model not in _coders:
        _coders[model] = MergeCoder(model)
    coder = _coders[model]
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(np.diff(sizes // AT_ONCE, prepend=-1))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            part = batch.slice(start, end - start)
            ids = coder.encode([t or "" for t in part.column("text").to_pylist()])
            first = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(first), pa.array(np.concatenate(ids))),
                pa.array(coder.decode(ids), pa.string())], ["doc_id", "ids", "decoded"])


class MergeCoder(dict):
    """Encodes and decodes with one model; as a dict it maps words to their ids, packed as 32-bit integers."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.library = library = SentencePieceProcessor(model_proto=model)
        pieces = {library.id_to_piece(i): i for i in range(library.get_piece_size())}
        self.of_byte = [pieces.get(f"<0x{b:02X}>", -1) for b in range(256)]
        if not all(map(library.is_byte, self.of_byte)) or any(map(library.is_unused, pieces.values())):
            raise ValueError("needs a vocabulary with a piece for every byte and without unused pieces")
        self.ids = {p: i for p, i in pieces.items() if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        self.order = {p: -library.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("needs a vocabulary without pieces that reach over a space")
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.end = np.array([library.eos_id()], np.int32).tobytes()
        self.new: list[str] = []
        self.size = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, each with the end id."""
        if self.size > REMEMBERED:
            self.clear()
            self.size = 0
        found = [b"".join(map(self.__getitem__, self.words.findall(self.library.normalize(t)))) + self.end for t in texts]
        self._check()
        return [np.frombuffer(ids, np.int32) for ids in found]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text that each row of ids stands for; bytes that aren't UTF-8 become U+FFFD."""
        return self.library.decode([i.tolist() for i in ids], num_threads=1)

    def __missing__(self, word: str) -> bytes:
        packed = self._pack(word)
        self.new.append(word)
        if len(word) <= LONGEST:
            self[word] = packed
            self.size += len(word)
        return packed

    def _pack(self, word: str) -> bytes:
        ids, of_byte = self.ids, self.of_byte
        return np.array([i for p in self.merge(word) for i in ((ids[p],) if p in ids else map(of_byte.__getitem__, p.encode()))], np.int32).tobytes()

    def _check(self) -> None:
        """Compare the words met since the last check with the library's encoding of them in a row."""
        rows = [[f"{SPACE}a"]]
        for word in self.new:
            rows[-1].append(word)
            if len(rows[-1]) == 100 or not word.strip(SPACE):  # spaces without a word end a text
                rows.append(rows[0][:1])
        self.new = []
        for words, ids in zip(rows, self.library.encode(["".join(r)[len(SPACE):] for r in rows], num_threads=1), strict=True):
            if b"".join(self.get(w) or self._pack(w) for w in words) != np.array(ids, np.int32).tobytes():
                raise ValueError(f"the sentencepiece library encodes these words in another way: {''.join(words)[:200]!r}")

    def merge(self, word: str) -> list[str]:
        """The pieces of a word, left to right."""
        return self._merge_long(word) if len(word) > LONGEST else self._merge_short(word)

    def _merge_short(self, word: str) -> list[str]:
        """With the agenda in the order of the pairs, which is quickest while it is short."""
        part, score = list(word), self.order.get
        agenda = [score(pair, math.inf) for pair in map(add, part, part[1:])]
        while agenda and (best := min(agenda)) < math.inf:
            i = agenda.index(best)
            part[i] += part.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = score(part[i - 1] + part[i], math.inf)
            if i < len(agenda):
                agenda[i] = score(part[i] + part[i + 1], math.inf)
        return part

    def _merge_long(self, word: str) -> list[str]:
        """With the agenda as a heap, for text without spaces."""
        order, part, n = self.order, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map("".join, pairwise(word))) if pair in order]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not part[i] or j == n or part[i] + part[j] != pair:
                continue  # one of the two has been merged with another neighbour
            part[i], part[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := pair + part[k]) in order:
                    heappush(agenda, (order[right], i, right))
            if (h := before[i]) >= 0 and (left := part[h] + pair) in order:
                heappush(agenda, (order[left], h, left))
        return [p for p in part if p]

"""Token ids of whole texts by a public tokenizer file, encoded once per distinct piece.

A text is cut before spaces, and before some punctuation, where the tokenizer never
joins characters across the cut, so the pieces' ids in a row are the text's ids.
Whether it does is tried out when it is loaded; one that joins words gets whole
texts. Most pieces repeat, and each task keeps the ids of those it has met, up to a
limit in bytes. The tokenizer itself stays in the Python worker for its next tasks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from tessera.llm.words import Texts

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: What a task remembers of pieces and their ids before it starts afresh.
REMEMBERED_BYTES = 128 << 20
#: The library takes more time a character for longer texts, so pieces are joined up to this length.
_JOINED_CHARS = 1000
_STOPS = ".,;:!?\n"
_LEFT = ("a", "Z", "1", "é", "中", "e\u0301", ".", ",", "'", "-", "(", "_", "don't", "a.", "\na")
_RIGHT = ("a", "Z", "1", "é", "中", ".", "'s", "-", "(", "_", " a", "\na", "\n", "...", "")
_STOP = np.isin(np.arange(256), list(_STOPS.encode()))
_encoders: dict[tuple[int, bool], PieceEncoder] = {}


@dataclass
class Tokens:
    """Ids of several texts; ``ids[first[i]:first[i + 1]]`` are text i's. Spans are character positions in the text."""

    ids: np.ndarray
    first: np.ndarray
    begins: np.ndarray | None = None
    ends: np.ndarray | None = None


def read_model(path: str) -> str:
    """The tokenizer file's content, which jobs send to their workers."""
    return Path(path).read_text(encoding="utf-8")


@contextmanager
def encoder(model: str, spans: bool = False) -> Iterator[PieceEncoder]:
    """This worker's encoder for a tokenizer file's content. It forgets the pieces it has met at the end.

    Workers live on for other jobs, which need the memory.
    """
    key = zlib.crc32(model.encode()), spans
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model, spans)
    try:
        yield _encoders[key]
    finally:
        _encoders[key].forget()


class _Column:
    """An array that rows are added to, without copying the earlier ones each time."""

    def __init__(self, dtype: type, *shape: int):
        self.room, self.n = np.zeros((1024, *shape), dtype), 0

    def add(self, rows: np.ndarray) -> None:
        end = self.n + len(rows)
        if end > len(self.room):
            grown = np.empty((2 * end, *self.room.shape[1:]), self.room.dtype)
            grown[:self.n] = self.room[:self.n]
            self.room = grown
        self.room[self.n:end] = rows
        self.n = end


class PieceEncoder:
    def __init__(self, model: str, spans: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spans = spans
        #: A special token: the library cuts texts at it before anything else.
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark, self.mark_id = max(((t.content, i) for i, t in added.items() if t.special and not (
            t.lstrip or t.rstrip or t.single_word or t.normalized)), default=(None, -1))
        self.at_spaces = splits_before(self.tokenizer, " ")
        self.at_stops = self.at_spaces and splits_before(self.tokenizer, _STOPS)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.first, self.size, self.places = _Column(np.uint32), _Column(np.int64), _Column(np.int64), _Column(np.int64, 2)
        self.first.add(np.zeros(1, np.int64))
        self.held = 0

    def _groups(self, pieces: list[str]) -> list[list[str]]:
        """Pieces to encode as one text with the special token between them; those that hold it stay alone."""
        if self.mark is None:
            return [[p] for p in pieces]
        alone = [[p] for p in pieces if self.mark in p]
        if alone:
            pieces = [p for p in pieces if self.mark not in p]
        before = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))) // _JOINED_CHARS
        ends = [*(np.flatnonzero(np.diff(before)) + 1).tolist(), len(pieces)]
        return alone + [pieces[i:j] for i, j in zip([0, *ends], ends, strict=False) if j > i]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        groups = self._groups(pieces)
        encode = self.tokenizer.encode_batch if self.spans else self.tokenizer.encode_batch_fast
        for i in range(0, len(groups), 1000):
            some = groups[i:i + 1000]
            texts = [g[0] if len(g) == 1 else self.mark.join(g) for g in some]
            for group, found in zip(some, encode(texts, add_special_tokens=False), strict=True):
                self._remember(group, found)

    def _remember(self, group: list[str], found: object) -> None:
        new = np.array(found.ids, np.uint32)
        marks = np.flatnonzero(new == self.mark_id) if len(group) > 1 else np.zeros(0, np.int64)
        self.known.update(zip(group, range(len(self.known), len(self.known) + len(group)), strict=True))
        size = np.fromiter(map(len, group), np.int64, len(group))
        ends = np.append(marks - np.arange(len(marks)), len(new) - len(marks))
        self.size.add(size)
        self.first.add(self.ids.n + ends)
        self.ids.add(np.delete(new, marks) if len(marks) else new)
        if self.spans:
            place = np.concatenate([[0], np.cumsum(size[:-1] + len(self.mark or ""))])
            found_at = np.delete(np.array(found.offsets, np.int64).reshape(-1, 2), marks, axis=0)
            self.places.add(found_at - np.repeat(place, np.diff(ends, prepend=0))[:, None])
        # A string and its dictionary entry take about 150 bytes besides up to 4 a character.
        self.held += 150 * len(group) + 4 * int(size.sum()) + (20 if self.spans else 4) * len(new)

    def encode(self, texts: Texts) -> Tokens:
        """Ids of every whole text, without special tokens."""
        if self.held > REMEMBERED_BYTES:
            self.forget()
        cuts = _cuts(texts, self.at_spaces, self.at_stops)
        offsets = np.append(cuts, len(texts.data))
        pieces = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(texts.data)).dictionary_encode()
        names, known = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known  # several times as fast as to_pylist()
        self._learn([p for p in names if p not in known])
        at = np.fromiter(map(known.__getitem__, names), np.int64, len(names))[pieces.indices.to_numpy()]
        first = self.first.room
        n = first[at + 1] - first[at]
        bounds = np.concatenate([[0], np.cumsum(n)])
        token = np.repeat((first[at] - bounds[:-1]).astype(np.int32), n) + np.arange(bounds[-1], dtype=np.int32)
        of_text = np.searchsorted(cuts, texts.bounds)
        if not len(token):
            return Tokens(np.zeros(0, np.uint32), bounds[of_text], *(np.zeros((2, 0), np.int64) if self.spans else ()))
        out = Tokens(self.ids.room[token], bounds[of_text])
        if self.spans:
            place = np.concatenate([[0], np.cumsum(self.size.room[at])])
            shift = np.repeat(place[:-1] - np.repeat(place[of_text[:-1]], np.diff(of_text)), n)
            out.begins = self.places.room[token, 0] + shift
            out.ends = self.places.room[token, 1] + shift
        return out


def splits_before(tokenizer: Tokenizer, characters: str) -> bool:
    """Whether texts may be cut before these characters, after a visible one (a letter, but for spaces).

    Tries all pairs of some beginnings and endings: the parts must split into the
    same words alone as together.
    """
    added = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(t.lstrip or t.rstrip or t.single_word or set(characters) & set(t.content) for t in added):
        return False

    def words(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    left = _LEFT if characters == " " else [x + "a" for x in _LEFT]
    return all(words(a + c + b) == words(a) + words(c + b) for a in left for c in characters for b in _RIGHT)


def _cuts(texts: Texts, at_spaces: bool, at_stops: bool) -> np.ndarray:
    """Where pieces begin: at each text that isn't empty, at spaces after other characters, and at stops after a-z."""
    data = texts.data
    cut = np.zeros(len(data), bool)
    cut[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    if at_stops:
        stops = np.flatnonzero(_STOP[data[1:]]) + 1
        cut[stops[(data[stops - 1] >= ord("a")) & (data[stops - 1] <= ord("z"))]] = True
    if not at_spaces:
        return np.flatnonzero(cut)
    spaces = np.flatnonzero(data == 0x20)
    spaces = spaces[spaces > 0]
    last = data[spaces - 1]
    follows = (last > 0x20) & (last != 0x7F)
    wide = np.flatnonzero(last >= 0x80)  # no cut where the character before may be a wide space
    before, second = spaces[wide], data[spaces[wide] - 2]
    follows[wide] = ~(((second == 0xC2) & np.isin(last[wide], (0x85, 0xA0)))
                      | (np.isin(data[np.maximum(before - 3, 0)], (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x80, 0x81, 0x9A))))
    cut[spaces[follows]] = True
    return np.flatnonzero(cut)

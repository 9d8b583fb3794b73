"""Character n-gram models with modified Kneser-Ney smoothing, one per language.

Text is read as bytes folded into 64 classes: lower-case letters and common
punctuation keep one each, capitals, digits and other symbols share theirs, and
bytes of other scripts fall into sixteen. So a language has 64**4 different
4-grams at most, whatever the size of the corpus, and a model has a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.words import Texts, count_by_text, text_slices

ORDER, _BITS = 4, 6
_FOLD = np.full(256, 31, np.int32)
_FOLD[[0x20, *range(0x09, 0x0E)]] = 0
_FOLD[0x0A] = 1
_FOLD[ord("a"):ord("z") + 1] = np.arange(2, 28)
_FOLD[ord("A"):ord("Z") + 1] = 28
_FOLD[ord("0"):ord("9") + 1] = 29
_FOLD[[ord(c) for c in ".,;:'\"!?-()/|"]] = np.arange(32, 45)
_FOLD[0x80:] = 48 + np.arange(0x80, 0x100) % 16


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's n-grams, and where each text's begin. Texts shorter than the order have none."""
    folded = _FOLD[texts.data]
    codes = folded.copy()
    for back in range(1, ORDER):
        codes[back:] |= folded[:-back] << (_BITS * back)
    size = np.diff(texts.bounds)
    inside = np.ones(len(codes), bool)
    for back in range(ORDER - 1):
        at = texts.bounds[:-1] + back
        inside[at[size > back]] = False
    return codes[inside], np.concatenate([[0], np.cumsum(np.maximum(size - ORDER + 1, 0))])


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all texts; each task adds up its own counts first."""
    counted = docs.select("lang", "text").mapInArrow(_count, "lang string, gram int, n long")
    return counted.groupBy("lang", "gram").sum("n").withColumnRenamed("sum(n)", "n")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str | None, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for texts in text_slices(batch.column("text")):
            codes, bounds = grams(texts)
            own = np.array(langs[texts.first:texts.first + len(texts)], object)
            for lang in set(own):
                mine = np.repeat(own == lang, np.diff(bounds)) if len(set(own)) > 1 else slice(None)
                found = _tally(codes[mine], None)
                known = totals.get(lang)
                totals[lang] = found if known is None else _tally(*map(np.concatenate, zip(known, found, strict=True)))
    for lang, (codes, n) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes, pa.int32()), pa.array(n, pa.int64())], ["lang", "gram", "n"])


def _tally(codes: np.ndarray, n: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and their counts or the sums of ``n``."""
    if n is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes, kind="stable")
        codes, n = codes[order], n[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.diff(np.append(first, len(codes))) if n is None else (np.add.reduceat(n, first) if len(first) else n)


@dataclass
class Level:
    """One order of a model in arrays sorted by code: n-grams with log probabilities, and contexts with log back-off weights."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels of order 1 to ``ORDER`` from the highest order's sorted n-grams and their counts."""
    tables = [(codes.astype(np.int64), counts.astype(np.int64))]
    for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters before an n-gram
        tables.append(_tally(tables[-1][0] & ((1 << _BITS * order) - 1), np.ones(len(tables[-1][0]), np.int64)))
    levels: list[Level] = []
    for order, (g, n) in enumerate(reversed(tables), 1):
        having = np.bincount(np.minimum(n, 5), minlength=6).astype(float)
        y = having[1] / max(1.0, having[1] + 2 * having[2])
        discounts = np.array([0, *(min(k, max(0.1, k - (k + 1) * y * having[k + 1] / max(1.0, having[k]))) for k in (1, 2, 3))])
        taken = discounts[np.minimum(n, 3)]
        contexts, first = np.unique(g >> _BITS, return_index=True)
        total, left = np.add.reduceat(n, first), np.add.reduceat(taken, first)
        at = np.repeat(np.arange(len(contexts)), np.diff(np.append(first, len(g))))
        lower = np.exp(_look_up(levels, g & ((1 << _BITS * (order - 1)) - 1)))
        p = (n - taken) / total[at] + (left / total)[at] * lower
        levels.append(Level(g, np.log(p), contexts, np.log(left / total)))
    return levels


def _look_up(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """Log probability of each n-gram's last character; of ``levels``' highest order or any below."""
    if not levels:
        return np.full(len(codes), -_BITS * np.log(2))
    top = levels[-1]
    at = np.minimum(np.searchsorted(top.grams, codes), len(top.grams) - 1)
    out = top.log_p[at]
    new = np.flatnonzero(top.grams[at] != codes)
    if len(new):
        contexts = codes[new] >> _BITS
        at = np.minimum(np.searchsorted(top.contexts, contexts), len(top.contexts) - 1)
        weight = np.where(top.contexts[at] == contexts, top.log_backoff[at], 0)
        out[new] = weight + _look_up(levels[:-1], codes[new] & ((1 << _BITS * (len(levels) - 1)) - 1))
    return out


class Scorer:
    """A model unfolded for scoring: a row of log probabilities for every context it has seen."""

    def __init__(self, levels: list[Level]):
        self.levels = levels
        contexts = levels[-1].contexts
        self.row = np.full(1 << _BITS * (ORDER - 1), -1, np.int32)
        self.row[contexts] = np.arange(len(contexts))
        every = (contexts[:, None] << _BITS) + np.arange(1 << _BITS)
        self.log_p = _look_up(levels, every.reshape(-1)).astype(np.float32)

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        row = self.row[codes >> _BITS]
        out = self.log_p[(row << _BITS) + (codes & ((1 << _BITS) - 1))]
        new = np.flatnonzero(row < 0)
        out[new] = _look_up(self.levels, codes[new].astype(np.int64))
        return out


def log_perplexity(scorer: Scorer, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Surprise per letter, in nats, of texts given by their n-grams; NaN for texts without any.

    Dividing by letters and digits alone keeps strings of symbols, each easy to
    guess after the first, from making a text look ordinary.
    """
    surprise = np.concatenate([[0], np.cumsum(scorer.log_probabilities(codes), dtype=np.float64)])[bounds]
    last = codes & ((1 << _BITS) - 1)
    letters = count_by_text(((last >= 2) & (last < 30)) | (last >= 48), bounds)
    return np.where(np.diff(bounds) > 0, -np.diff(surprise) / np.maximum(letters, 1), np.nan)

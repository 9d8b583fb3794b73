"""Quality rules for texts: repetition and length counts, and perplexity bands per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.perplexity import Scorer, count_grams, grams, kneser_ney, log_perplexity
from tessera.llm.words import Texts, count_by_text, mix, run_hashes, span_hashes, text_slices, word_spans
from tessera.session import checkpoint, ship_package

LEAST_WORDS, WINDOW_WORDS, MOST_REPEATED_PERCENT = 20, 8, 30
#: Half the width of a band in interquartile ranges, and what short texts get on top: this over the root of their length.
BAND_WIDTH, SHORT_TEXT_WIDTH = 5.0, 2.0
#: Bounds of half a band's width in nats a letter. Random letters lie about 1.8 above ordinary text.
LEAST_WIDTH, MOST_WIDTH = 0.2, 1.0
#: Steps a nat in which perplexities are counted, and the weight that the texts of one source share.
_STEPS, _SOURCE_WEIGHT = 1000, 10**10

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, its perplexity and the verdict ``kept``.

    Counts: ``n_words``; ``word_chars``, the characters in words; ``n_symbols``,
    those of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in 8-word windows that occur twice or
    more. ``base_failed`` texts have under 20 words or more than 30% repeated ones.

    A character model is counted over the distinct texts of each ``lang`` (null is
    a group of its own), and their perplexities give the group's band: texts above
    read as noise, texts below as filler, and neither is kept. Every ``source``
    has the same weight in a band, so neither copies nor one large source decide
    it. A null text counts as empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    firsts = checkpoint(docs.where("doc_id is not null").groupBy("lang", F.xxhash64("text")).agg(F.min(F.struct("doc_id", "source")).alias("first")).select("first.*"))
    docs = docs.select("doc_id", "lang", "text")
    counts = count_grams(docs.join(firsts, "doc_id", "left_semi")).toPandas()  # at most 64**4 rows a language
    models = {}
    for lang, own in counts.groupby("lang", dropna=False):
        own = own.sort_values("gram")
        models[lang if isinstance(lang, str) else None] = kneser_ney(own["gram"].to_numpy(), own["n"].to_numpy())
    shared = spark.sparkContext.broadcast(models)
    columns = ", ".join(f"{c} long" for c in _COUNTS)
    measured = checkpoint(docs.mapInArrow(lambda batches: _measure(batches, shared), f"doc_id long, lang string, {columns}, log_perplexity double"))
    usual = spark.createDataFrame(_bands(measured.join(firsts, "doc_id")), "_lang string, centre double, width double")
    width = F.col("width") + SHORT_TEXT_WIDTH / F.sqrt(F.greatest("word_chars", F.lit(1)))
    away = F.col("log_perplexity") - F.col("centre")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.join(usual, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id", *_COUNTS, failed.alias("base_failed"), F.exp("log_perplexity").alias("perplexity"),
        (~failed & F.coalesce(F.abs(away) <= width, F.lit(True))).alias("kept"))


def _bands(texts: DataFrame) -> list[tuple[str | None, float, float]]:
    """Language, centre and half the width of every band."""
    steps = texts.where((F.col("n_words") >= LEAST_WORDS) & F.col("log_perplexity").isNotNull()).groupBy(
        "lang", "source", F.round(F.col("log_perplexity") * _STEPS).cast("long").alias("step")).count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("lang", "source"))
    weights = steps.withColumn("weight", (share * _SOURCE_WEIGHT).cast("long")).groupBy("lang", "step").agg(F.sum("weight").alias("weight"))
    found = weights.toPandas().sort_values("step")  # a few thousand steps a language
    return [(lang if isinstance(lang, str) else None, *band(own["step"].to_numpy() / _STEPS, own["weight"].to_numpy()))
            for lang, own in found.groupby("lang", dropna=False)]


def band(values: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Centre and half the width of the band of ordinary texts, from sorted log perplexities.

    Noise lies far above ordinary text, so the lower quartile is ordinary even if
    most texts are noise. Median and quartiles are those of the texts around it.
    """
    def quantiles(of: np.ndarray, *shares: float) -> np.ndarray:
        total = np.cumsum(weights[of])
        return values[of][np.searchsorted(total, np.array(shares) * total[-1])]

    (low,) = quantiles(np.arange(len(values)), 0.25)
    first, centre, third = quantiles(np.flatnonzero(np.abs(values - low) <= MOST_WIDTH), 0.25, 0.5, 0.75)
    return float(centre), float(np.clip(BAND_WIDTH * (third - first), LEAST_WIDTH, MOST_WIDTH))


def _measure(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    scorers = {lang: Scorer(levels) for lang, levels in shared.value.items()}
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            rows = batch.slice(texts.first, len(texts))
            langs = np.array(rows.column("lang").to_pylist(), object)
            codes, bounds = grams(texts)
            size, score = np.diff(bounds), np.full(len(texts), np.nan)
            for lang in set(langs):
                own = langs == lang
                if lang in scorers and size[own].any():
                    score[own] = log_perplexity(scorers[lang], codes[np.repeat(own, size)], np.concatenate([[0], np.cumsum(size[own])]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), rows.column("lang").cast(pa.string()), *map(pa.array, text_counts(texts)), pa.array(score, from_pandas=True)],
                ["doc_id", "lang", *_COUNTS, "log_perplexity"])


def text_counts(texts: Texts) -> list[np.ndarray]:
    """The counts of ``_COUNTS`` for every text."""
    data, bounds = texts.data, texts.bounds
    starts, ends, first = word_spans(texts)
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] = 1
    np.subtract.at(in_word, ends, 1)
    characters = (np.cumsum(in_word[:-1]) > 0) & ((data & 0xC0) != 0x80)
    return [np.diff(first), count_by_text(characters, bounds), count_by_text(_SYMBOL[data], bounds),
            _repeated_lines(texts, starts), _repeated_words(span_hashes(data, starts, ends), first)]


def _repeated_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    breaks = np.flatnonzero(texts.data == 0x0A)
    begins = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([texts.bounds[1:], breaks]), kind="stable")
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, begins)
    begins, ends = begins[filled], ends[filled]
    of = np.searchsorted(texts.bounds, begins, side="right") - 1
    _, again = _repeats(span_hashes(texts.data, begins, ends), of)
    return np.bincount(of[again], minlength=len(texts))


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    n = np.diff(first)
    of = np.repeat(np.arange(len(n)), np.maximum(n - WINDOW_WORDS + 1, 0))
    at = np.concatenate([[0], np.cumsum(np.maximum(n - WINDOW_WORDS + 1, 0))])[:-1]
    place = np.arange(len(of)) - at[of] + first[:-1][of]
    earliest, again = _repeats(run_hashes(words, WINDOW_WORDS)[place], of)
    windows = place[np.concatenate([earliest, again])]
    edges = np.zeros(len(words) + 1, np.int32)
    np.add.at(edges, windows, 1)
    np.subtract.at(edges, windows + WINDOW_WORDS, 1)
    return count_by_text(np.cumsum(edges[:-1]) > 0, first)


def _repeats(hashes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items that occur again in their text: the first of each kind, and the later ones."""
    keys = mix(hashes + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order], prepend=np.uint64(0)) == 0
    same[:1] = False
    leads = ~same
    leads[:-1] &= same[1:]
    leads[-1:] = False
    return order[leads], order[same]

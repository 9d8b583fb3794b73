"""Language identification by compression.

Each language has a dictionary: raw text of that language which a zstandard
compressor may refer to. A text belongs to the language whose dictionary
compresses it to the fewest bytes. Only letters count, without regard to case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ship_package

#: A dictionary holds the first ``SAMPLE_CHARS`` characters of ``SAMPLE_TEXTS`` texts at most.
SAMPLE_TEXTS, SAMPLE_CHARS = 256, 400
#: Long texts are compressed in parts, so that they refer to the dictionaries and not to themselves.
PART_CHARS = 1024
#: Least share by which the best language must beat the second to count as certain.
MARGIN = 0.02
LEVEL = 6
UNKNOWN = "und"

_OTHERS = re.compile(r"[\W\d_]+")


def learn_dictionaries(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary per non-null ``lang``, from a sample of ``text`` bounded by ``texts`` and ``chars``.

    The sample is chosen by a hash of the text, so it doesn't depend on the order of rows.
    """
    parts = labelled.where("lang is not null and length(text) > 0").select("lang", F.substring("text", 1, chars).alias("part")).where(
        F.col("part").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("part"), "part")
    chosen = parts.withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts)
    found: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "n").collect():
        found.setdefault(row["lang"], []).append(row["part"])
    return {lang: "\n".join(dict.fromkeys(map(_letters, parts))).encode() for lang, parts in found.items()}


def _letters(text: str) -> str:
    return _OTHERS.sub(" ", text).lower()


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """``doc_id, lang_pred, score, certain`` for every text.

    ``score`` is the share by which the best language's size is below the
    second's, from 0 to 1 (1 if there is no second). ``certain`` is false where
    it is under ``margin``. Null texts and texts without a letter are ``und``
    with score 0, as is every text if there are no dictionaries. Ties go to the
    language whose dictionary has the text's words most often.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _identify(batches, dictionaries, margin), "doc_id long, lang_pred string, score double, certain boolean")


def _identify(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes], margin: float) -> Iterator[pa.RecordBatch]:
    import zstandard

    compressors = {}
    for lang, content in sorted(dictionaries.items()):
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=LEVEL)
        compressors[lang] = zstandard.ZstdCompressor(dict_data=shared, write_checksum=False, write_content_size=False)

    def judge(text: str | None) -> tuple[str, float]:
        text = _letters(text or "")
        if not compressors or text in ("", " "):
            return UNKNOWN, 0.0
        parts = [text[i:i + PART_CHARS].encode() for i in range(0, len(text), PART_CHARS)]
        sizes = sorted((sum(len(c.compress(p)) for p in parts), lang) for lang, c in compressors.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        tied = [lang for size, lang in sizes if size == sizes[0][0]]
        if len(tied) > 1:
            words = {f" {w} ".encode() for w in text.split()}
            tied.sort(key=lambda lang: -sum(map(dictionaries[lang].count, words)))
        return tied[0], 1 - sizes[0][0] / sizes[1][0]

    for batch in batches:
        found = [judge(text.as_py()) for text in batch.column("text")]
        scores = [score for _, score in found]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()), pa.array([lang for lang, _ in found], pa.string()), pa.array(scores, pa.float64()),
            pa.array([s >= margin and lang != UNKNOWN for lang, s in found], pa.bool_())], ["doc_id", "lang_pred", "score", "certain"])

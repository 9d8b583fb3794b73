"""Token counts of the parts of a text, from one encoding of the whole text.

Encoding parts on their own gives other tokens at their borders, and sums that
differ from the whole text's. Here each text is encoded once, and its tokens are
matched with its sections by character position. A token that reaches over a
border counts for one section only, so the counts add up to the text's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.tokens import encoder, read_model
from tessera.llm.words import count_by_text, text_slices
from tessera.session import ship_package

_COLUMNS = "doc_id long, section long, start long, length long, n_tokens long, n_crossing long"


def count_section_tokens(docs: DataFrame, tokenizer_file: str, owner: str = "first") -> DataFrame:
    """``doc_id, section, start, length, n_tokens, n_crossing`` for every section of every text.

    Sections are the lines of a text, each with the line break that ends it, and
    are numbered from 0; ``start`` and ``length`` are in characters. A token
    belongs to the section of its first character, or of its last one if
    ``owner`` is ``"last"``. ``n_crossing`` says how many of a section's tokens
    reach into another. Null and empty texts have no sections.
    """
    if owner not in ("first", "last"):
        raise ValueError("owner must be 'first' or 'last'")
    ship_package(docs.sparkSession)
    model = read_model(tokenizer_file)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _count(batches, model, owner), _COLUMNS)


def _count(batches: Iterator[pa.RecordBatch], model: str, owner: str) -> Iterator[pa.RecordBatch]:
    with encoder(model, spans=True) as pieces:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                tokens = pieces.encode(texts)
                character = (texts.data & 0xC0) != 0x80
                place = np.concatenate([[0], np.cumsum(character)])  # characters before each byte
                starts = np.union1d(texts.bounds[:-1][np.diff(texts.bounds) > 0], np.flatnonzero(texts.data == 0x0A) + 1)
                starts = starts[starts < len(texts.data)]
                of = np.searchsorted(texts.bounds, starts, side="right") - 1
                ends = np.append(starts[1:], len(texts.data))
                shift = np.repeat(place[texts.bounds[:-1]], np.diff(tokens.first))
                first = np.searchsorted(place[starts], tokens.begins + shift, side="right") - 1
                last = np.searchsorted(place[starts], np.maximum(tokens.ends - 1, tokens.begins) + shift, side="right") - 1
                mine, n = first if owner == "first" else last, len(starts)
                number = np.arange(n) - np.searchsorted(of, np.arange(len(texts)))[of] if n else starts
                doc_ids = batch.column("doc_id").slice(texts.first, len(texts)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([
                    doc_ids.take(pa.array(of)), *map(pa.array, (
                        number, place[starts] - place[texts.bounds[of]], count_by_text(character, np.append(starts, len(texts.data))) if n else ends - starts,
                        np.bincount(mine, minlength=n), np.bincount(mine[first != last], minlength=n)))],
                    [c.split()[0] for c in _COLUMNS.split(", ")])

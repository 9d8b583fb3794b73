"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

from tessera.llm.merge_pieces import MergeCoder, encode_pieces

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs tokenizer files")


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str]:
    """Random mixes of letters, spaces, space marks and characters of many scripts."""
    rnd = random.Random(3)
    ranges = [(32, 127), (32, 127), (32, 33), (0x80, 0x3000), (0x4E00, 0x9FFF), (0x1F300, 0x1F6FF), (0x2581, 0x2582), (0, 32)]
    texts = ["".join(chr(rnd.randrange(*rnd.choice(ranges))) for _ in range(rnd.randrange(150))) for _ in range(400)]
    return texts + ["", " ", "   ", "▁", "<s>x</s><0x41>", "a" * 3000, "中文没有空格" * 300, " " * 500 + "x ", "the cat " * 50]


def test_ids_and_texts_equal_the_librarys(spark, documents, model):
    texts = [None, *odd_texts()]
    rows = encode_pieces(documents(*texts), model).orderBy("doc_id").collect()
    library = MergeCoder(Path(model).read_bytes()).library
    ids = library.encode([t or "" for t in texts], add_eos=True)
    assert [r.ids for r in rows] == ids and [r.decoded for r in rows] == library.decode(ids)
    assert encode_pieces(documents("a").where("false"), model).count() == 0


def test_long_and_short_words_merge_alike(model):
    coder = MergeCoder(Path(model).read_bytes())
    for text in odd_texts():
        assert coder._merge_short(text[:200]) == coder._merge_long(text[:200])


def test_a_wrong_merge_is_noticed(model):
    coder = MergeCoder(Path(model).read_bytes())
    coder.order = {}
    with pytest.raises(ValueError, match="another way"):
        coder.encode(["the cat"])

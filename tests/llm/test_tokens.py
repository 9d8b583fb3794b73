"""Token ids of pieces against the library's ids of whole texts."""

from __future__ import annotations

import os
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm import token_files, tokens
from tessera.llm.tokens import PieceEncoder, read_model
from tessera.llm.words import text_slices

CHARACTERS = " \n\t.,'a bZé中\u0301\u00a0\u3000\u00851_-<|s!?"


def ids_and_spans(encoder: PieceEncoder, texts: list[str]) -> list[tuple]:
    found = []
    for some in text_slices(pa.array(texts)):
        out = encoder.encode(some)
        for a, b in zip(out.first[:-1], out.first[1:], strict=True):
            found.append((out.ids[a:b].tolist(), list(zip(out.begins[a:b].tolist(), out.ends[a:b].tolist(), strict=True))))
    return found


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_spans_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rnd = random.Random(3)
    texts = ["".join(rnd.choices(CHARACTERS, k=rnd.randrange(40))) for _ in range(5000)]
    texts += ["", "a<|endoftext|>b c<|endoftext|>. d", "don't.'s", "word. " * 3000, "中文" * 5000]
    encoder = PieceEncoder(read_model(path), spans=True)
    assert encoder.at_spaces and encoder.at_stops
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert ids_and_spans(encoder, texts) == [(w.ids, w.offsets) for w in want]


def small_tokenizer(split: object) -> Tokenizer:
    """Four tokens, of which one reaches over a space and one over a full stop."""
    vocab = {"a": 0, " ": 1, "b": 2, ".": 3, " b": 4, "a b": 5, "a.": 6}
    tokenizer = Tokenizer(models.BPE(vocab=vocab, merges=[(" ", "b"), ("a", " b"), ("a", ".")]))
    if split:
        tokenizer.pre_tokenizer = split
    return tokenizer


@pytest.mark.parametrize("split", [None, pre_tokenizers.Split(" ", "merged_with_next"), pre_tokenizers.Split("b", "isolated")])
def test_tokens_that_reach_over_spaces_or_stops_are_kept(split):
    tokenizer = small_tokenizer(split)
    texts = ["a b", "a. b a.", "b b", "", "a b"]
    encoder = PieceEncoder(tokenizer.to_str(), spans=True)
    assert not encoder.at_stops
    assert ids_and_spans(encoder, texts) == [(w.ids, w.offsets) for w in tokenizer.encode_batch(texts)]


def test_memory_does_not_grow_with_texts_without_spaces(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1 << 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd, library = random.Random(4), Tokenizer.from_file(path)
    encoder, most = PieceEncoder(read_model(path)), 0
    for _ in range(12):
        texts = ["".join(rnd.choices("天地玄黄宇宙洪荒日月", k=3000)) for _ in range(20)]
        for some in text_slices(pa.array(texts)):
            out = encoder.encode(some)
        assert out.ids[:out.first[1]].tolist() == library.encode(texts[0]).ids
        most = max(most, encoder.ids.n)
    assert most < 500_000


def test_pieces_are_forgotten_when_their_task_ends():
    model = small_tokenizer(pre_tokenizers.Split(" ", "merged_with_next")).to_str()
    with tokens.encoder(model) as encoder:
        (some,) = text_slices(pa.array(["a b b"]))
        assert encoder.encode(some).ids.tolist() == [0, 4, 4] and encoder.known
    assert not encoder.known and not encoder.held and not encoder.ids.n
    with tokens.encoder(model) as again:
        assert again is encoder and again.encode(some).ids.tolist() == [0, 4, 4]


@pytest.mark.parametrize("n, frames", [(0, []), (2, [2]), (5, [5]), (12, [5, 7]), (13, [5, 5, 3])])
def test_a_small_rest_joins_the_last_frame(monkeypatch, n, frames):
    monkeypatch.setattr(token_files, "FRAME_IDS", 10)
    monkeypatch.setattr(token_files, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 3)))
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": ["a"]}) for i in range(n)]
    rows = [b.to_pylist()[0] for b in token_files._write(iter(batches), small_tokenizer(None).to_str(), end_id=7)]
    assert [len(r["doc_ids"]) for r in rows] == frames and [r["frame"] for r in rows] == list(range(len(frames)))
    read = [d for b in token_files._read(iter([pa.RecordBatch.from_pylist([r], schema=token_files._FRAMES) for r in rows])) for d in b.to_pylist()]
    assert [(d["doc_id"], d["n_tokens"], d["ids"]) for d in read] == [(i, 2, bytes([0, 0, 0, 0, 7, 0, 0, 0])) for i in range(n)]

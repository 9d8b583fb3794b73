"""Each operator against a plain version of its rule, on small rows with nulls, empty texts and copies."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import near_dups
from tessera.llm.article import main_text
from tessera.llm.id_coder import decode_blocks, encode_blocks, order0_table
from tessera.llm.language import identify_languages, learn_dictionaries
from tessera.llm.line_dedup import remove_repeated_passages
from tessera.llm.mixing import mix_sources
from tessera.llm.near_dups import near_duplicates
from tessera.llm.packing import closest_sum, pack_documents
from tessera.llm.quality import judge_quality, text_counts
from tessera.llm.token_counts import count_section_tokens
from tessera.llm.token_files import read_token_files, with_starts, write_token_files
from tessera.llm.vector_search import search_blocks
from tessera.llm.words import text_slices

WORDS = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu") for b in ("la", "men", "so", "vi", "x")]


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(50)) for _ in range(n))


def test_near_copies_form_groups_and_other_texts_stay_alone(documents):
    text = prose(1, 200)
    near = text.rsplit(" ", 3)[0]
    docs = documents(None, "", text, prose(2, 200), near, text.upper(), "one two", "one two", "  ")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert {i: c for i, (_, c, _) in got.items()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 2, 5: 2, 6: 6, 7: 6, 8: 8}
    assert got[0][0] == 0 and got[6][0] == 1 and got[2][0] == 196
    assert all(kept == (i == c) for i, (_, c, kept) in got.items())
    assert near_duplicates(docs.where("false")).count() == 0


def test_partners_are_found_among_many_texts_on_one_template(documents):
    template = " ".join(f"t{i}" for i in range(85))

    def text(i: int) -> str:  # 90 of 110 words in common with its partner, 85 of 115 with all others
        return " ".join([template, *(f"p{i // 2}x{j}" for j in range(5)), *(f"d{i}x{j}" for j in range(10))])

    got = {r.doc_id: r.component_id for r in near_duplicates(documents(*map(text, range(1000))), shingle_words=1).collect()}
    assert all(c in (i, i - i % 2) for i, c in got.items())
    assert sum(got[i] == i - 1 for i in range(1, 1000, 2)) >= 0.98 * 500


def test_partners_are_found_in_nodes_too_large_for_a_task(documents, monkeypatch):
    monkeypatch.setattr(near_dups, "TASK_NODE_SIZE", 100)
    template = " ".join(f"t{i}" for i in range(85))
    texts = [" ".join([template, *(f"p{i // 2}x{j}" for j in range(5)), *(f"d{i}x{j}" for j in range(10))]) for i in range(1000)]
    copies = [" ".join([*(f"c{j}" for j in range(300)), f"e{i}"]) for i in range(400)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(*texts, *copies), shingle_words=1).collect()}
    assert all(got[i] in (i, i - i % 2) for i in range(1000))
    assert sum(got[i] == i - 1 for i in range(1, 1000, 2)) >= 0.9 * 500
    assert {got[i] for i in range(1000, 1400)} == {1000}


def test_partners_are_found_in_large_nodes_that_hardly_shrink(documents, monkeypatch):
    monkeypatch.setattr(near_dups, "TASK_NODE_SIZE", 100)
    template = " ".join(f"t{i}" for i in range(88))
    # 92 of 108 words in common with its partner, 88 of 112 with all others
    texts = [" ".join([template, *(f"p{i // 2}x{j}" for j in range(4)), *(f"d{i}x{j}" for j in range(8))]) for i in range(1000)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(*texts), shingle_words=1).collect()}
    assert all(c in (i, i - i % 2) for i, c in got.items())
    assert sum(got[i] == i - 1 for i in range(1, 1000, 2)) >= 0.99 * 500


def test_pairs_of_a_crowd_are_not_listed_and_its_links_are_found(documents, monkeypatch):
    listed, compared = [], []
    pairs, within = near_dups._pairs, near_dups._confirm_crowds
    monkeypatch.setattr(near_dups, "_pairs", lambda *a: listed.append(pairs(*a)) or listed[-1])
    monkeypatch.setattr(near_dups, "_confirm_crowds", lambda *a: compared.append(within(*a)) or compared[-1])
    monkeypatch.setattr(near_dups, "GROUP_TEXTS", 50)
    template = " ".join(f"t{i}" for i in range(174))
    # 180 of 220 words in common with its partner, 174 of 226 with all others, which looks similar enough
    texts = [" ".join([template, *(f"p{i // 2}x{j}" for j in range(6)), *(f"d{i}x{j}" for j in range(20))]) for i in range(600)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(*texts), shingle_words=1).collect()}
    assert all(c == i - i % 2 for i, c in got.items())
    assert compared and listed[-1].count() < 25 * len(texts)


def test_only_texts_of_candidate_pairs_are_shuffled(spark, documents):
    docs = documents(*(prose(i // 2, 40) for i in range(400)), None).select("doc_id", "text")
    found = near_dups._confirm(docs, spark.createDataFrame([(6, 7), (7, 8)], "a long, b long"), 5, 80)
    assert [tuple(r) for r in found.collect()] == [(6, 7)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()

    # Ids of another type that come twice or are negative.
    many = spark.range(-20_000, 20_000).selectExpr("cast(id as int) doc_id", "'x' text")
    wanted = set(range(-20_000, 20_000, 7))
    got = [r.doc_id for r in near_dups._marked(many.union(many), spark.range(-20_000, 20_000, 7)).collect()]
    assert wanted <= set(got) and len(got) == 2 * len(set(got)) and len(set(got)) < len(wanted) + 50
    assert near_dups._marked(many, spark.range(0)).count() == 0


@pytest.mark.parametrize("depth", [3, 6, 9])
def test_hardly_a_pair_at_the_threshold_misses_all_trees(depth):
    meets = 0.8 ** (depth + near_dups.TASK_DEPTH)
    assert (1 - meets) ** near_dups._trees(80, near_dups.RECALL, depth) <= 0.001


def test_groups_equal_comparing_all_documents(documents):
    rnd = random.Random(12)
    texts = []
    for _ in range(60):  # families of texts with up to a fifth of their words replaced
        words = prose(rnd.randrange(10**6), rnd.choice((3, 30, 120))).split()
        for _ in range(rnd.randrange(1, 9)):
            changes = rnd.sample(range(len(words)), rnd.randrange(0, len(words) // 20 + 1))
            texts.append(" ".join(f"new{rnd.randrange(10**6)}" if i in changes else w for i, w in enumerate(words)))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(max(1, len(t.split()) - 3))} for t in texts]
    want = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if want[a] != want[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                want = [min(want[a], want[b]) if c in (want[a], want[b]) else c for c in want]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(*texts), shingle_words=4).collect()}
    assert sum(got[i] == c for i, c in enumerate(want)) >= 0.97 * len(texts) and len(set(want)) < len(texts)


def test_repeated_passages_stay_in_one_place_only(documents):
    passage = prose(3, 60)
    got = [r.text for r in remove_repeated_passages(documents(f"a\n{passage}\nb", f"c\n{passage}", None, "", "a\nc")).orderBy("doc_id").collect()]
    assert got == [f"a\n{passage}\nb", "c", None, "", "a\nc"]


@pytest.mark.parametrize("length", [5, 10, 20])
def test_repeated_passages_of_short_lines_go_as_a_whole(documents, length):
    rnd = random.Random(length)
    passages = [[prose(rnd.randrange(10**9), 12) for _ in range(length)] for _ in range(100)]
    own = [[[prose(rnd.randrange(10**9), 12) for _ in range(rnd.randrange(1, 9))] for _ in range(2)] for _ in range(200)]
    docs = documents(*("\n".join([*own[i][0], *passages[i % 100], *own[i][1]]) for i in range(200)))
    got = {r.doc_id: r.text.split("\n") for r in remove_repeated_passages(docs).collect()}
    assert all(got[i] == [*own[i][0], *passages[i], *own[i][1]] for i in range(100))
    left = [got[i] for i in range(100, 200)]
    assert all(set(own[i][0] + own[i][1]) <= set(got[i]) for i in range(100, 200))
    assert sum(len(lines) - len(own[100 + i][0] + own[100 + i][1]) for i, lines in enumerate(left)) <= 0.05 * 100 * length


def test_text_that_repeats_itself_keeps_one_place(documents):
    line = prose(5, 8)
    got = [r.text for r in remove_repeated_passages(documents("\n".join([line] * 30), f"x\n{line}\n{line}\n{line}\n{line}\ny")).orderBy("doc_id").collect()]
    assert line in got[0].split("\n") and len(got[0].split("\n")) < 10 and got[1].split("\n")[0] == "x" and got[1].split("\n")[-1] == "y"


def test_text_counts_match_plain_counting():
    texts = ["", "a b\na b\n\nc", " ".join("abcdefgh" * 2), "é #x"]
    (part,) = text_slices(pa.array(texts))
    words, characters, symbols, lines, repeated = (c.tolist() for c in text_counts(part))
    assert words == [0, 5, 16, 2] and characters == [0, 5, 16, 3] and symbols == [0, 0, 0, 1]
    assert lines == [0, 1, 0, 0] and repeated == [0, 0, 16, 0]


def test_quality_rejects_short_texts_and_keeps_ordinary_ones(documents):
    got = {r.doc_id: r for r in judge_quality(documents(*(prose(i, 80) for i in range(20)), None, "short")).collect()}
    assert sum(got[i].kept for i in range(20)) >= 18
    assert got[20].base_failed and got[21].base_failed and not got[21].kept


def test_quality_bands_hold_when_a_third_is_noise_and_a_third_copies(documents):
    rnd = random.Random(9)
    # Random letters, made up for this test.
    noise = [" ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80)) for _ in range(60)]
    own, copies = [prose(i, 80) for i in range(60)], [prose(99, 80)] * 60
    for texts in (own + noise, own + copies * 4, own + noise + copies):
        kept = {r.doc_id for r in judge_quality(documents(*texts)).where("kept").collect()}
        assert kept == {i for i, text in enumerate(texts) if text not in noise}


def test_one_source_of_noise_does_not_move_the_band(documents):
    rnd = random.Random(9)
    # Random letters, made up for this test.
    noise = [" ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80)) for _ in range(200)]
    docs = documents(*noise, source="hot")
    for source in "abc":
        docs = docs.union(documents(*(prose(ord(source) * 100 + i, 80) for i in range(10)), source=source).withColumn("doc_id", F.col("doc_id") + 1000 * ord(source)))
    assert {r.doc_id >= 1000 for r in judge_quality(docs).where("kept").collect()} == {True}
    assert judge_quality(docs).where("kept").count() == 30


def test_sources_come_near_their_targets_and_reruns_agree(documents):
    docs = documents(*["w " * 10] * 400, source="a").union(documents(*["w " * 10] * 400, source=None)).union(documents(None, source="b"))
    rows = mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))
    taken = {s: sum(r.copies * r["size"] for r in rows if r.source == s) for s in ("a", None)}
    target = {r.source: r.target for r in rows}
    assert all(abs(taken[s] - target[s]) < 0.2 * target[s] for s in taken) and target["b"] == 0
    assert max(r.copies for r in rows) <= 3


def test_small_sources_of_uneven_documents_come_near_their_targets(documents):
    rnd = random.Random(3)
    docs = None
    for i, source in enumerate(("a", "b", "c", None)):
        some = documents(*("w " * int(10 ** rnd.uniform(0, 3.5)) for _ in range(40 + 60 * i)), source=source)
        some = some.withColumn("doc_id", F.col("doc_id") + 1000 * i).withColumns({"rate": F.lit("x"), "_source": F.lit(1)})
        docs = docs.union(some) if docs else some
    rows = mix_sources(docs).collect()
    for source in ("a", "b", "c", None):
        mine = [r for r in rows if r.source == source]
        assert mine[0].source_size == sum(r["size"] for r in mine) and {r.rate for r in mine} == {"x"}
        assert abs(sum(r.copies * r["size"] for r in mine) - mine[0].target) < 0.02 * mine[0].target
    assert mix_sources(docs.where("false")).count() == 0


def test_closest_sum_equals_trying_every_subset():
    rnd = random.Random(5)
    for _ in range(200):
        lengths = [rnd.randrange(1, 30) for _ in range(rnd.randrange(0, 7))]
        space = rnd.randrange(0, 70)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        found = closest_sum({n: lengths.count(n) for n in lengths}, space)
        assert sum(found) == max(s for s in sums if s <= space)
        assert all(found.count(n) <= lengths.count(n) for n in found)


def test_closest_sum_reads_no_more_lengths_once_the_space_is_full():
    class Counts(dict):
        def __getitem__(self, n: int) -> int:
            read.append(n)
            return super().__getitem__(n)

    read: list[int] = []
    assert closest_sum(Counts.fromkeys(range(1, 1001), 1), 1000) == [1000]
    assert set(read) == {1000}


def test_id_coder_round_trip_and_damage():
    rnd = np.random.default_rng(6)
    for ids in (rnd.zipf(1.3, 20_000) % 50_000, np.zeros(5000, int), np.arange(3), np.zeros(0, int)):
        ids = ids.astype(np.uint32)
        symbols, shares = order0_table(ids)
        blocks, sums = encode_blocks(ids, symbols, shares)
        assert (decode_blocks(blocks, sums, len(ids), symbols, shares) == ids).all()
    blocks, sums = encode_blocks(np.arange(9, dtype=np.uint32), *order0_table(np.arange(9, dtype=np.uint32)))
    with pytest.raises(ValueError):
        decode_blocks([b"x" + blocks[0][1:]], sums, 9, *order0_table(np.arange(9, dtype=np.uint32)))


def test_code_of_ids_stays_readable():
    ids = (np.arange(9000) ** 2 % 701 % 50).astype(np.uint32)
    assert encode_blocks(ids, *order0_table(ids))[1] == [3383863917, 1673343496, 237818598]


def test_vector_search_equals_comparing_with_all():
    rnd = np.random.default_rng(7)
    vectors, ids = rnd.integers(-9, 9, (700, 6)), np.arange(700) * 3
    found, scores = search_blocks(ids[:40], vectors[:40], ids, vectors, 5)
    for i in range(40):
        every = sorted((-int(vectors[i] @ v), int(n)) for n, v in zip(ids, vectors, strict=True) if n != ids[i])[:5]
        assert [(-int(s), int(n)) for n, s in zip(found[i], scores[i], strict=True)] == every


def test_languages_are_told_apart(spark, documents):
    one, two = [prose(i, 60) for i in range(20)], [prose(i, 60).translate(str.maketrans("aeiou", "yzqjw")) for i in range(20)]
    learned = learn_dictionaries(documents(*one[:15], lang="x").union(documents(*two[:15], lang="y")))
    got = [r.lang_pred for r in identify_languages(documents(*one[15:], *two[15:], None, "12 !"), learned).orderBy("doc_id").collect()]
    assert got == ["x"] * 5 + ["y"] * 5 + ["und"] * 2


def test_main_text_leaves_out_what_surrounds_it():
    page = ("<nav><a href=/>Home</a></nav><div class=page><h1>A &amp; B</h1><p>One,  two, three and a good deal more.<p>Short."
            "<div class=comments><p>I, too, have, an, opinion, and it is a long one.</div></div><footer>Imprint</footer>")
    assert main_text(page) == "A & B\nOne, two, three and a good deal more.\nShort."
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""


@pytest.mark.parametrize("page", [
    "<html class=no-sidebar><body class='single has-sidebar'><div>{}</div></body></html>",
    "<div><p class=notice>Please note.{}</div>",
    "<ul><li class=share>Share<li>{}</ul>",
    "<table><tr><td class=sidebar>Menu<th>{}</table>",
    "<head><title>A title</title><meta charset=utf-8><div>{}</div>",
    "<nav><div><a href=/>Home</a></nav><div>{}</div>",
    "<body><form id=aspnetForm><input type=hidden><div>{}</div><form>Search <input></form></form>",
])
def test_main_text_survives_what_ordinary_pages_do(page):
    text = "<p>One, two, three and a good deal more of the article.<p>And a second paragraph, which is long, too."
    assert main_text(page.format(text)) == text[3:].replace("<p>", "\n")


def test_short_parts_beside_the_longest_section_stay():
    long = "One, two, three and a good deal more of the article. " * 20
    page = (f"<div><div><p>{long}</p><p>{long}</p></div><h4>At last</h4><div><p>It ends.</p></div><ul><li>One</ul><table><tr><td>7</table>"
            "Loose text.<ul><li><a href=/>Another page</a></ul></div>")
    assert main_text(page) == "\n".join([long.strip()] * 2 + ["At last", "It ends.", "One", "7", "Loose text."])


@pytest.mark.parametrize("page", [
    "<article class='post has-comments'>{0}{1}</article>",
    "<article class='related-post'>{0}{1}</article>",
    "<div class='single-post comments-open'>{0}{1}</div>",
    "<article><section class=market-share>{0}</section><section id=widget-design>{1}</section></article>",
    "<main><article>{0}{1}</article><section><h2>More stories</h2><p>Another story, told on another page of this site, and so on.</p></section></main>",
    "<article>{0}{1}<div class=comments><p>I, too, have, an, opinion, and, it, is, a, long, one, and it goes on and on.</div></article>",
    "<div class=ad>An advert, which is, in short, as long as the article that it stands by, if not longer.</div><article>{0}{1}</article>",
    "<div><nav><a href=/>Home</a></nav><div><div>{0}</div><div>{1}</div></div></div>",
])
def test_names_of_classes_do_not_decide_alone(page):
    text = ["One, two, three and a good deal more of the article.", "And a second paragraph, which is long, too."]
    assert main_text(page.format(*(f"<p>{t}</p>" for t in text))) == "\n".join(text)


def test_headings_beside_divided_text_stay_and_deep_pages_take_little_time():
    text = "<p>One, two, three and a good deal more of the article.</p>" * 3
    assert main_text(f"<h1>Heading</h1><p>The lead.</p><div><div>{text}</div><div>{text}</div></div>").startswith("Heading\nThe lead.\nOne")
    began = time.process_time()
    assert main_text("<div>" * 100_000 + "deep" + "</section>" * 100_000) == "deep"
    assert time.process_time() - began < 30


def test_forms_with_little_text_are_left_out():
    form = "<form><p>Your name and your address, please: <input></p></form>"
    assert main_text(f"<div><p>{'One, two, three and more. ' * 9}</p>{form}</div>") == ("One, two, three and more. " * 9).strip()


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs tokenizer files")
def test_token_operators_agree_with_the_library(spark, documents, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a  b\n\nc d", prose(8, 9000), "été 　 x", "a  b\n\nc d"]
    docs, tokenizer = documents(*texts), Tokenizer.from_file(path)
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]

    write_token_files(docs, f"{scratch}/ids", path, end_id=2)
    rows = with_starts(read_token_files(spark, f"{scratch}/ids"), f"{scratch}/ids").orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == ids
    assert [r.start for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]

    pieces = pack_documents(docs, path, end_id=2).orderBy("doc_id", "start").collect()
    joined = {i: b"".join(r.ids for r in pieces if r.doc_id == i) for i in range(len(ids))}
    assert all(zlib.crc32(joined[i]) == zlib.crc32(np.array(x, "<u4").tobytes()) for i, x in enumerate(ids))
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096

    counts = count_section_tokens(docs, path).groupBy("doc_id").sum("n_tokens").collect()
    assert {r[0]: r[1] for r in counts} == {i: len(x) - 1 for i, x in enumerate(ids) if len(x) > 1}

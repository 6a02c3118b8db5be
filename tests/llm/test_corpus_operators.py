"""The corpus operators against brute force, reference libraries and exact round trips.

All texts are made up for the tests. ODD holds null, empty and repeated rows, a text of
one endless word, and columns whose names clash with what the operators add.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from avlkit.llm import (
    byte_bpe,
    components,
    decontamination,
    html_text,
    language_id,
    language_model,
    line_dedup,
    near_dedup,
    passage_dedup,
    quality_rules,
    queries,
    token_counts,
)
from avlkit.llm.text import blocks
from tests.compare import rows_of_spark

SCHEMA = "doc_id long, text string, lang string, score string, n_tokens string, kept string, ids string"
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "Short."), (None, "no id " * 40), (5, "same text here " * 30),
    (5, "same text here " * 30), (6, "same text here " * 30), (7, "x" * 300_000), (8, "Ünïcode 中文 😀 <|endoftext|>"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None, "a", "b", "c", "d") for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_odd_rows_and_empty_tables(spark, odd, tokenizer_dir):
    ranks = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    benchmark = spark.createDataFrame([(1, "same text here same text here"), (2, None), (3, "")], "item_id long, text string")
    steps = {
        "quality": quality_rules.apply_quality_rules,
        "passages": passage_dedup.drop_repeated_passages,
        "lines": line_dedup.dedupe_lines,
        "groups": near_dedup.near_duplicates,
        "language": lambda d: language_id.predict(d, language_id.train(d)),
        "scores": lambda d: language_model.score_texts(d, language_model.train(d)),
        "count": lambda d: token_counts.count_tokens(d, f"{tokenizer_dir}/byte_bpe_50k.json"),
        "encode": lambda d: byte_bpe.encode_texts(d, ranks),
    }
    for name, step in steps.items():
        assert step(odd).count() == len(ODD), name
        assert step(odd.limit(0)).count() == 0, name
    leaks = decontamination.find_leaks(odd, benchmark)
    assert Counter(r.doc_id for r in leaks.collect()) == {5: 2, 6: 1}
    assert decontamination.drop_leaky(odd, benchmark).count() == len(ODD) - 3
    assert decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_common_lines_match_sql(spark, sf_small, odd_dir):
    import duckdb

    for folder in (sf_small, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        want = sorted(con.execute(queries.DOCUMENTS_WITHOUT_COMMON_LINES_SQL).fetchall())
        assert sorted(rows_of_spark(queries.documents_without_common_lines(spark, folder))) == want


def test_line_runs_merge_by_level(spark, scratch_dir):
    runs = line_dedup.LineRuns(spark, f"{scratch_dir}/runs", min_documents=5)
    for batch in range(5):
        line_dedup.index_lines(runs, spark.createDataFrame([(f"All\nown {batch}",)], "text string"))
    assert [len(level) for level in runs.levels] == [2, 1]
    assert runs.rows().count() == 8 and runs.common().count() == 1


def test_lines_known_to_be_common_are_not_added_again(spark, scratch_dir):
    runs = line_dedup.LineRuns(spark, f"{scratch_dir}/runs", min_documents=2)
    batch = spark.createDataFrame([("All\nown",), ("all",)], "text string")
    line_dedup.index_lines(runs, batch)
    line_dedup.index_lines(runs, batch)
    assert sorted(r.documents for r in runs.rows().collect()) == [1, 1, 2]
    assert runs.common().count() == 2
    assert {r.text for r in line_dedup.drop_common_lines(runs, spark.createDataFrame([(1, "ALL\nnew\nown")], "doc_id long, text string")).collect()} == {"new"}


def _without_repeats(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        yield b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


def test_repeated_passages_match_brute_force(spark):
    rnd = random.Random(3)
    texts = [" ".join(rnd.choices("abc" if i % 3 else "a", k=rnd.choice([0, 34, 35, 36, 80, 200]))) for i in range(60)]
    passage = " ".join(f"p{k}" for k in range(50))
    texts += [" ".join(f"{i}-{k}" for k in range(40)) + f" {passage} end{i}" for i in range(200)] + [None, "z " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(_without_repeats(texts, 35))


def test_groups_match_brute_force(spark):
    rnd = random.Random(4)
    texts = []
    for _ in range(12):  # each text is an edited copy of an earlier one
        family = [[f"w{rnd.randrange(500)}" for _ in range(120)]]
        for _ in range(9):
            copy = list(rnd.choice(family))
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = f"e{rnd.randrange(9999)}"
            family.append(copy)
        texts += [" ".join(w) for w in family]
    sets = [{tuple(t.split()[i : i + 4]) for i in range(len(t.split()) - 3)} for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, shingle_words=4).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert all(found[i].n_shingles == len(s) and found[i].kept == (root[i] == i) for i, s in enumerate(sets))


def test_links_within_a_large_group_of_loosely_alike_texts(spark):
    common = [f"c{k}" for k in range(100)]
    texts = []
    for i in range(600):  # 80.3 % overlap within each pair of texts, 72.5 % or less between pairs
        both = [f"p{i}x{k}" for k in range(6)]
        texts += [" ".join([*common, *both, *(f"own{i}{side}x{k}" for k in range(13))]) for side in "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, shingle_words=1).collect()}
    assert [found[i] for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))]


def test_one_row_stays_of_each_group(spark):
    words = [f"w{k}" for k in range(100)]
    alike, other = [" ".join(words), " ".join([*words, "end"])], "another text that has nothing in common with those"
    rows = [(1, alike[0]), (1, alike[0]), (1, alike[1]), (2, alike[1]), (1, other), (3, other), (None, "a text without an id"), (4, "")] * 2
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert len(found) == 4 and {(1, other), (None, "a text without an id"), (4, "")} < set(found)
    assert sum(i == 1 and t in alike for i, t in found) == 1


def test_groups_shuffle_texts_and_buckets_once(spark, capsys):
    """A second shuffle of either would hold as much disk again."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        docs = spark.createDataFrame([(1, "a b c", "en", "s", 5)], "doc_id long, text string, lang string, source string, n_chars long")
        corpus_pipeline.keep_one_of_each_group(spark, docs, "").explain()
        after_join, join, _ = capsys.readouterr().out.partition("SortMergeJoin")
        assert join and "Exchange" not in after_join

        nodes = spark.createDataFrame([(1, [7, 8]), (2, [7, 9]), (3, [5, 9])], "node long, bands array<long>")
        pairs = near_dedup._centre_pairs(near_dedup._coarse(nodes))
        assert {tuple(p) for p in pairs.collect()} == {(1, 2), (2, 3)}
        capsys.readouterr()
        pairs.explain()
        assert "ReusedExchange" in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert sorted((r.node, r.root) for r in found) == [(i, 0) for i in range(61)] + [(100, 100), (101, 100)]


def test_token_counts_match_library(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(json.load(file))
    rnd, library = random.Random(5), Tokenizer.from_file(path)
    parts = ["'", "s", "re", "r", "v", "ll", "'ve", " ", "  ", "\n", "\n\n", "\t", " ", "I'll", "12", "!?", "é", "中", "<|endoftext|>", "ing", "😀"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(5000)]
    found = [int(n) for b in blocks(pa.record_batch({"text": texts}), block_bytes=5000) for n in counter.count_block(b)]
    assert found == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_bpe_round_trip_and_stitching(tokenizer_dir):
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"))
    text = ("It's  a\n\n test, 中文 don't…  " * 300 + " " * 500 + "x" * 700) * 3
    want = np.array(coder.encoding.encode_ordinary(text), "<u4").tobytes()
    assert isinstance(coder.encoding, tiktoken.Encoding)
    for chunk, overlap in ((50, 5), (700, 20)):
        pieces = list(coder.pieces(text, chunk, overlap))
        assert len(pieces) > 3 and b"".join(map(coder.encode, pieces)) == want
    assert coder.decode(coder.encode(text)) == text.encode()


def test_leaks_with_edits():
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew a potion"
    finder = decontamination.ItemFinder([(9, item)], 5)
    assert [h[:2] for h in finder.find("Before.  " + item.upper().replace("FOX", "F0X").replace(" LAZY", "\nLAZ") + " after")] == [(9, 2)]
    assert not list(finder.find(item.replace("quick brown fox", "slow green cat")))
    assert decontamination.best_match("kitten", "a sitting b")[0] == 2


def test_language_of_held_out_documents(spark, sf_mid):
    want = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    held = [r for r in queries.document_languages(spark, sf_mid).collect() if r.held_out]
    assert sum(r.lang_pred == want[r.doc_id] for r in held) > 0.98 * len(held)


def test_model_beats_single_words(spark, sf_mid):
    held = [r for r in queries.document_scores(spark, sf_mid).collect() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 for r in held)


def _pair_scores(texts, asked):
    """log10 probabilities by an interpolated modified Kneser-Ney model of word pairs, from plain dictionaries."""

    def pairs_of(text):
        words = ["<s>", *text.split(), "</s>"]
        return list(zip(words, words[1:], strict=False))

    def discounts(counts):
        n = Counter(counts)
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05) for k in (1, 2, 3))]

    pairs = Counter(p for t in texts for p in pairs_of(t))
    sources = Counter(b for _, b in pairs)
    d, e = discounts(pairs.values()), discounts(sources.values())
    unseen = sum(e[min(n, 3)] for n in sources.values()) / len(pairs) / (len(sources) + 1)
    seen, held_back = Counter(), Counter()
    for (a, _), n in pairs.items():
        seen[a] += n
        held_back[a] += d[min(n, 3)]

    def chance(a, b):
        alone = (sources[b] - e[min(sources[b], 3)]) / len(pairs) + unseen
        n = pairs[a, b]
        return (n - d[min(n, 3)] + held_back[a] * alone) / seen[a] if seen[a] else alone

    return [sum(np.log10(chance(a, b)) for a, b in pairs_of(t)) for t in asked]


def test_scores_match_brute_force(spark):
    rnd = random.Random(6)
    texts = [" ".join(f"w{int(rnd.paretovariate(0.7))}" for _ in range(rnd.randrange(30))) for _ in range(150)]
    asked = [*texts[:40], "w1 w2 never w1", "never seen", ""]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(rows, model).collect()}
    assert [found[i] for i in range(len(asked))] == pytest.approx(_pair_scores(texts, asked))


def test_quality_rules_take_out_lines(spark):
    prose = "\n".join(" ".join(f"word{i}x{k}" for k in range(12)) + "." for i in range(9))
    menu = "Home | About | News | Contact | Help"
    rows = [(1, f"{menu}\n{prose}\nAll rights reserved."), (2, "\n".join(f"{menu} | word{i} | item{i}" for i in range(30)))]
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == prose and found[1].kept and not found[2].kept and found[2].text == ""


def test_pages_lose_what_their_site_repeats(spark):
    def page(i):
        return f"<title>t</title><div class=menu>M</div><div class=x>Our  site</div><p>Story {i} &amp;\n more<br>text<script>'</p>'</script><p>End {i}"

    rows = [(i, f"http://A.example/{i}", page(i)) for i in range(12)] + [(99, None, None), (98, "http://b.example/", page(98))]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 & more text\nEnd 3" and found[99] == ""
    assert found[98] == "Our site\nStory 98 & more text\nEnd 98"


def test_layout_names_do_not_drop_the_article():
    def texts(html):
        return html_text.main_text(html, set()).split("\n")

    story = "<p>A story of some length, told in one paragraph.</p>"
    aside = "<div class='sidebar'>Links</div>"
    for name in ("site-content no-sidebar", "layout has-sidebar", "post with-comments", "overflow-hidden"):
        assert texts(f"<div class='{name}'><p>Short.</p></div>{story}") == ["Short.", "A story of some length, told in one paragraph."]
    assert texts(f"<div class='page header'><h1>Title</h1>{aside}</div>{story}") == ["Title", "A story of some length, told in one paragraph."]
    assert texts(f"<div id='sidebar-layout'><article>Short.</article>{aside}</div>{story}") == ["Short."]
    assert texts(f"<div class='widget'>{story}{aside}</div><p>End.") == ["A story of some length, told in one paragraph.", "End."]
    assert texts(f"{aside}{story}<p>See <span class='ad'>this</span> too.") == ["A story of some length, told in one paragraph.", "See too."]


def test_decoded_documents_equal_their_texts(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for r in queries.document_tokens(spark, sf_small).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert queries.document_tokens(spark, sf_small).agg(F.min("n_tokens")).first()[0] >= 0

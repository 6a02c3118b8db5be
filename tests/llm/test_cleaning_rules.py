"""Line rules, page texts and the language stage on texts made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from avlkit.llm.html_text import branch_importance, extract_text
from avlkit.llm.quality_rules import line_fails

PROSE = "The bus came late because of the snow, and nobody at the stop knew when the next one would be there. "


@pytest.mark.parametrize(
    ("line", "fails"),
    [
        (PROSE, False),
        (PROSE * 3 + "You can click here to read the timetable.", False),
        ("All rights reserved by the publishers of this page and by " + "the authors of its texts, " * 30, True),
        ("Tous droits réservés.", True),
        ("Datenschutzerklärung", True),
        ("Zurück »", True),
        ("Iniciar sesión", True),
        ("Home | News | Contact | About", True),
        ("{a: 1, b: [2], c: #3} == <x>", True),
        ("中文的句子没有空格，但是也是正常的文字。" * 20, False),
    ],
)
def test_lines_are_judged_the_same_at_any_length(line, fails):
    assert line_fails(line.strip().encode()) == fails


def test_documents_without_any_label_stay(spark):
    rows = [(1, PROSE, None, "a", 10), (2, "12 34", None, "a", 5), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_page_texts_whatever_the_markup_around_them(spark):
    story = "<p>" + PROSE * 2 + "</p>"
    menu = "<div class='x1'>Start Routes Fares Help</div>"
    pages = [
        ("form", f"<body><form action='/'>{story}<input name='q'></form></body>", (PROSE * 2).strip()),
        ("teaser", f"<article><p>Read on.</p></article><div>{story}</div>", "Read on.\n" + (PROSE * 2).strip()),
        ("heading", f"<header>Site</header><article><header><h1>Snow</h1></header>{story}</article>", "Snow\n" + (PROSE * 2).strip()),
        ("quote", f"<div title=\"it's>{story}</div>", (PROSE * 2).strip()),
        ("small", f"{menu}<div>First story. {PROSE}</div>", f"First story. {PROSE}".strip()),
        ("small", f"{menu}<div>Second story. {PROSE}</div>", f"Second story. {PROSE}".strip()),
        ("long", "<p>" + PROSE * 5000 + "</p>", (PROSE * 5000).strip()),
        ("none", None, ""),
    ]
    rows = [(i, f"http://{site}.example/{i}", html, "clash") for i, (site, html, _) in enumerate(pages)]
    table = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text string")
    found = extract_text(table).collect()
    assert len(found) == len(rows) + 1
    assert {r.page_id: r.text for r in found} == {i: text for i, (_, _, text) in enumerate(pages)}
    assert extract_text(table.where("false")).collect() == []


def test_site_trees_judge_branches_by_all_that_lies_below(spark):
    footer = "<div class='x9'><p>" + "Written, printed and sent by the same few people since 1901. " * 3 + "</p><span>Page {0}</span><div class='t'>{0}</div></div>"
    menu = "<div class='x1'><div>Start</div><div>Routes</div></div>"
    stories = [f"<h2>Day {i}</h2>" + "".join(f"<p>{i} {k} {PROSE}</p>" for k in range(3 + i % 3)) for i in range(6)]
    rows = [(i, f"http://site.example/{i}", f"{menu}<div class='x2'>{story}</div>{footer.format(i)}") for i, story in enumerate(stories)]
    rows += [(i, f"http://other.example/{i}", f"<div class='x2'>{story}</div>{menu}") for i, story in enumerate(stories[:2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(pages.where("url like '%site%'")).collect()}
    assert found == {i: "\n".join([f"Day {i}", *(f"{i} {k} {PROSE}".strip() for k in range(3 + i % 3))]) for i in range(6)}
    assert all("Start" not in r.text and "Day" in r.text for r in extract_text(pages.where("url like '%other%'")).collect())
    for r in branch_importance(pages).collect():
        assert 0 <= r.importance <= 1 + 1e-9 and 0 < r.share <= 1 + 1e-9

"""Web pages and chat transcripts; all texts are made up for the tests."""

import random

import numpy as np
import pytest

from dugout.llm.pages import extract_main_text, page_lines, shared_lines
from dugout.llm.transcripts import best_path, fit_speakers, parse_transcripts, span_scores


def test_markup_decides_where_there_is_an_article(spark):
    html = """<head><title>T</title></head><nav>menu</nav><div class="ad">buy</div><article><h1>A&amp;B</h1><p>one
      <b>two</b><p>three<div class="comments">me too</div></article><footer>end</footer>"""
    rows = [(1, "http://h/a", html), (2, "http://h/b", None), (3, None, "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A&B\none two\nthree", 2: "", 3: ""}


def test_lines_shared_with_the_nearest_page_go(spark):
    page = lambda body: f"<div>Welcome to the site</div><div>{body}</div><div>All rights reserved</div>"
    rows = [(i, f"http://h/x/{i}", page(f"story {i}")) for i in range(4)] + [(9, "http://other/", page("alone"))]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[9] == "Welcome to the site\nalone\nAll rights reserved"
    assert sum(got[i] == f"story {i}" for i in range(4)) >= 3


@pytest.mark.parametrize("changed", [["now", "now"], ["first seen", "seen again"]])
def test_versions_of_one_page_keep_their_text(spark, changed):
    """Two copies or versions of a page lie next to each other; only what another page shares is template."""
    page = lambda *body: "".join(f"<div>{x}</div>" for x in ("Welcome to the site", *body, "All rights reserved"))
    story = ["The river rose again this week", "Two bridges had to be closed"]
    rows = [(i, f"http://h/a/{i}", page(*story, x)) for i, x in enumerate(changed)] + [(9, "http://h/b", page("A new school opens", "It has ten rooms"))]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {i: "\n".join([*story, x]) for i, x in enumerate(changed)} | {9: "A new school opens\nIt has ten rooms"}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(0, 9)) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert len(shared_lines(a, b)) == best[-1, -1]


def test_many_equal_lines_are_aligned_at_once():
    assert shared_lines(["yes", "no"] * 5000, ["no"] * 9000) == set(range(1, 10_000, 2))


def test_articles_lose_what_all_articles_around_them_share(spark):
    """A notice without telling markup stands in every article; one sentence is shared by some of them only."""
    page = lambda *body: "<article>" + "".join(f"<p>{x}</p>" for x in body) + "</article>"
    own = [[f"Headline {i}", f"The story of town {i} takes a long sentence to tell", *["Rain is due"] * (2 < i < 7)] for i in range(10)]
    rows = [(i, f"http://h/x/{i}", page(first, "Tell your friends", *rest)) for i, (first, *rest) in enumerate(own)]
    rows += [(20 + i, f"http://small/{i}", page(f"Town {i} has a long story", "Rain is due")) for i in range(3)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {i: "\n".join(x) for i, x in enumerate(own)} | {20 + i: f"Town {i} has a long story\nRain is due" for i in range(3)}


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(5), []
    for conv in range(120):
        for part in range(8):
            role = ("user", "assistant")[part % 2]
            marker = {"user": "Q: ", "assistant": "A: "}[role] if rng.random() < 0.9 else ""
            lines = ["what about it?"] if part % 2 == 0 else ["it is like this " * 8, "and so on"]
            rows.append((conv, part, role, marker + "\n".join(lines)))
    return spark.createDataFrame(rows, "conv_id long, part long, role string, text string")


def test_roles_are_recovered_on_unseen_conversations(labelled):
    model = fit_speakers(labelled.where("conv_id < 60"))
    turns = parse_transcripts(labelled.where("conv_id >= 60").drop("role"), model).where("turn = 0 and not continues")
    right = turns.withColumnRenamed("role", "found").join(labelled.select("conv_id", "part", "role"), ["conv_id", "part"])
    assert right.where("found = role").count() >= 0.95 * 480


def test_a_transcript_over_many_tasks_gets_the_path_of_one(spark, labelled):
    model = fit_speakers(labelled)
    long = labelled.selectExpr("1L as conv_id", "conv_id * 8 + part as part", "text")
    turns = lambda n: [tuple(r) for r in parse_transcripts(long, model).orderBy("part", "turn").collect()] if spark.conf.set("spark.sql.shuffle.partitions", n) is None else None
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert turns("1") == turns("7")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_nulls_and_no_rows(spark, labelled):
    model = fit_speakers(labelled)
    rows = [(None, None, None), (1, None, "A: x"), (1, 0, None), (1, 0, None)]
    assert parse_transcripts(spark.createDataFrame(rows, "conv_id long, part long, text string"), model).count() == 4
    assert parse_transcripts(spark.createDataFrame([], "conv_id long, part long, text string"), model).count() == 0
    seen = np.array([0, 3, 5])
    assert span_scores(model, seen).shape == (7, 6) and len(best_path(model, seen, None, None)) == 3


@pytest.mark.parametrize("html, text", [
    ('<body class="right-sidebar"><article><p>Story</article>', "Story"),
    ('<html class="no-js nav-open"><body><p>Story', "Story"),
    ('<div class="social science"><article>Story</article></div>', "Story"),
    ('<form action="/"><nav>Menu</nav><main>Story</main><input value="x"></form>', "Story"),
    ('<article><p class="ad">buy<p>Story</article>', "Story"),
    ('<article><ul><li class="promo">buy<li>Story<ul><li>inner</ul><li>end</ul></article>', "Story\ninner\nend"),
    ('<article>Story<form><label>Mail</label></form></article><div class="comments"><article>First!</article></div>', "Story"),
    ('<article>Story<div class="share">Tell all</div><table><tr><td class="ad">buy<td>cell</table></article>', "Story\ncell"),
])
def test_common_markup_keeps_its_story(html, text):
    # Markup made up for the test.
    assert "\n".join(line for _, line in page_lines(html)) == text

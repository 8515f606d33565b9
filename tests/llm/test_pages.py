"""Main text of pages made up for the tests."""

from __future__ import annotations

import itertools

import pytest

from paysift.llm.pages import TagCosts, best_stretch, extract_main_text, fit_costs, main_text, tokenize

PAGES = "page_id long, url string, html string, text string, n_chars int"


def page(article: str) -> str:
    return (f'<!DOCTYPE html><html><head><title>Not this</title><script>var t="</p>";</script></head><body><nav><ul><li>'
            f'<a href="/a">Menu</a></li></ul></nav><div class="ad">Buy this now</div><article>{article}</article>'
            f'<footer>&copy; Somebody and many other words of a long footer</footer></body></html>')


def test_stretch_equals_the_best_of_all():
    for scores in itertools.product((-2.0, -0.5, 1.0, 3.0), repeat=5):
        start, end = best_stretch(list(scores))
        spans = itertools.combinations(range(6), 2)
        assert sum(scores[start:end]) == max(0.0, *(sum(scores[a:b]) for a, b in spans))


def test_learned_costs_find_whole_articles():
    articles = ["<h1>A title</h1><p>Some words of text.</p><p>End.</p>", "<p>One.", "<p><b>Bold <i>words</i><br><p>more text here</p>"]
    costs = fit_costs([tokenize(page(a)) for a in articles])
    assert costs.of("foreign li") > costs.of("p")
    assert [main_text(page(a), costs) for a in articles] == [
        "A title\n\nSome words of text.\n\nEnd.", "One.", "Bold words\n\nmore text here"]


@pytest.mark.parametrize("html, text", [
    ('<div class="site-header">Site name</div><div class="post has-sidebar"><h1>Title</h1><p>One &amp; two&hellip;</div>',
     "Title\n\nOne & two…"),
    ('<p>First part.</p><form>Your name <input></form><aside>More</aside><p>Second\n\t part.</p>', "First part.\n\nSecond part."),
    ('<p>Text.</p><section id="comments"><p>I like this very much indeed, thanks a lot</p></section>', "Text."),
    ("<p title='a > b'>Quoted sign</p><!-- <p>hidden</p> -->", "Quoted sign"),
    ("<p>Cut off &am", "Cut off &am"), ("<p>open <a href='x", "open"), ("no markup", "no markup"), ("<p></p>", ""),
    ("<p>a&lt;b&gt;</p>", "a<b>"), ("<table><tr><td>1</td><td>2</td></tr></table>", "1\n\n2"),
])
def test_pages_without_an_article_element(html, text):
    assert main_text(html, TagCosts()) == text


def test_every_row_gets_a_text(spark):
    long = "<p>" + "word " * 100_000 + "end"
    rows = [(1, "u", page("<p>Text.</p>"), "x", 1), (1, "u", page("<p>Text.</p>"), "x", 1), (2, None, None, "x", 1),
            (None, "v", "", None, None), (3, "w", long, "x", 1), (4, "w", "</p></div>" * 5000 + "<p>" * 5000 + "a", "x", 1)]
    got = extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((str(r["page_id"]), r["n_chars"]) for r in got) == [
        ("1", 5), ("1", 5), ("2", 0), ("3", 500_003), ("4", 1), ("None", 0)]
    assert {r["text"] for r in got if r["page_id"] == 1} == {"Text."}
    assert extract_main_text(spark.createDataFrame([], PAGES)).collect() == []

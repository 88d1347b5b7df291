"""Main texts of made-up web pages."""

from __future__ import annotations

import pyarrow as pa
import pytest

from salesmart.llm import page_text

SITE = """<!DOCTYPE html><html><head><title>{0}</title><style>p > b {{}}</style></head><body class="has-sidebar">
<header><a href="/">Site</a></header><div class="top-ad">Buy {0} now
<article><h1>{0}</h1><p><b>First &amp; {0}<br>line<p>Sec<i>ond</i>  {1}
<aside>Aside {0}</aside><form>Mail <input></form><script>if (a < b) "</p>"</script></article>
<section id="comments"><article class="comment">I like {0}</article></section><footer>&copy; {0}</footer></body>"""

PLAIN = """<div id=nav><a href=1>Home</a> <a href=2>{0} news</a></div><div class=x>We use files of the browser.</div>
<div class=y><span>{0}</span> tells {1}</div><div class=z><a href=3>More {0}</a></div>"""


def test_articles_without_what_surrounds_them():
    names = ["apples", "pears", "plums", "figs"]
    got = page_text.main_texts([SITE.format(n, "x < y") for n in names])
    assert got == [f"{n} First & {n} line Second x < y" for n in names]


def test_one_page_is_enough_where_elements_tell_the_article():
    assert page_text.main_texts([SITE.format("kiwis", "z")]) == ["kiwis First & kiwis line Second z"]


def test_slots_decide_where_no_element_tells_the_article():
    got = page_text.main_texts([PLAIN.format(n, n * 2) for n in ("ab", "cd", "ef", "gh")])
    assert got == ["ab tells abab", "cd tells cdcd", "ef tells efef", "gh tells ghgh"]


def test_template_leaves_out_tags_of_the_content():
    pages = [[m for m, _ in page_text.parse("<div><ul>" + "<li>x</li>" * n + "</ul></div>" + "<p>y" * (n % 2) + "<i></i>")
              if m] for n in (1, 2, 3)]
    assert page_text.template(pages) == {"div", "/div", "ul", "/ul", "li", "/li", "i", "/i"}
    # An element that stands in two slots belongs to neither.
    mixed = [["a", "/a", "b", "a", "/a", "/b"], ["a", "/a", "b", "a", "/a", "a", "/a", "/b"], ["a", "/a", "b", "/b"]]
    assert page_text.template(mixed) == {"b", "/b"}


def test_broken_markup():
    assert page_text.main_texts(["", "<", "a<b", "<article>x", "<article>x</div></p>y<!-- z", "<script>a",
                                 '<article><a title="x>y">t</a><p class=\'q">u</article>']) == [
        "", "<", "a<b", "x", "x y", "", "t u"]


@pytest.mark.parametrize("large_hosts, group_pages", [(page_text.LARGE_HOSTS, page_text.GROUP_PAGES), (10, 3)])
def test_groups_nulls_and_other_columns(spark, monkeypatch, large_hosts, group_pages):
    monkeypatch.setattr(page_text, "LARGE_HOSTS", large_hosts)
    monkeypatch.setattr(page_text, "GROUP_PAGES", group_pages)
    article = lambda i: f"<nav>menu</nav><article>Text {i}</article>"
    rows = [(i, "http://Host.example/" + str(i), article(i % 7), i, "p") for i in range(230)]
    rows += [(None, None, article(9), 1, "p"), (500, "x", None, 2, None), (501, "http://a.example", "", 3, "p"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int, text string")
    got = page_text.extract(pages).collect()
    want = [(*r, f"Text {r[2].split('Text ')[1].split('<')[0]}" if r[2] else "") for r in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert page_text.extract(pages.limit(0)).collect() == []


def test_groups_hold_one_host_and_end_at_their_limits(monkeypatch):
    monkeypatch.setattr(page_text, "GROUP_PAGES", 3)
    monkeypatch.setattr(page_text, "GROUP_CHARACTERS", 10)
    rows = pa.RecordBatch.from_pydict({"host": list("aaaaaaabcc"), "spot": [0] * 10, "html": ["x"] * 7 + ["y" * 50, "z" * 9, "z" * 9]})
    for cut in range(1, 10):
        groups = page_text._groups(iter([rows[:cut], rows[cut:]]), "html")
        assert [len(g) for g in groups] == [3, 3, 1, 1, 1, 1]

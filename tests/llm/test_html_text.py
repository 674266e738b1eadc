"""Main text of pages, on made-up pages and on the sample table."""

from __future__ import annotations

import os
import re
from html import unescape

import pytest

from creditlens.llm import jobs
from creditlens.llm.html_text import extract_text, main_text

LONG = "This is the text of a page that has to say what it is about and that is long enough for it to be one. " * 2
LONG = LONG.strip()


def test_article_elements_are_taken_whole(spark, sf001):
    """The sample pages mark their text, so the marked part tells what is expected."""
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    found = jobs.page_texts(spark, sf001).collect()
    assert len(found) == len(pages)
    for row in found:
        article = re.search("<article>(.*)</article>", pages[row["page_id"]] or "", re.S)
        marked = re.sub("<[a-z/][^>]*>", "", re.sub("<br>", " ", re.sub("</?(p|h1)>", "\0", article[1] if article else "")))
        parts = [" ".join(unescape(b).split()) for b in marked.split("\0")]
        assert row["text"] == "\n\n".join(p for p in parts if p)
        assert row["n_chars"] == len(row["text"])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<", "<"),
        ("a &lt; b &amp;amp; c<script>x</script>d<!-- e", "a < b &amp; cd"),
        (f"<nav>Home</nav><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p><footer>{LONG}</footer>", f"Title\n\n{LONG}\n\nShort.\n\n{LONG}"),
        (f"<p>{LONG}</p><div class='comments'><p>{LONG}</p></div>", LONG),
        (f"<p>{LONG}</p><form>{LONG}<input></form><aside>{LONG}</aside>", LONG),
        ("<style>p{}</style><title>t</title>", ""),
        ("<nav>Home</nav><h1>Title</h1><p>One line.</p><p>Another.</p><footer>Imprint</footer>", "Title\n\nOne line.\n\nAnother."),
        (f"<nav>Меню</nav><p>{'Это текст страницы. ' * 20}</p><footer>Адрес</footer>", ("Это текст страницы. " * 20).strip()),
    ],
)
def test_blocks_of_one_page(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("mark", ["class='layout has-sidebar'", "class=no-sidebar", "id=page class='with-cookie-notice'"])
def test_marks_of_wrappers_do_not_decide(mark):
    rest = f"<div class=sidebar>{LONG}</div><div class=comments><article>{LONG}</article><p>{LONG}</p></div>"
    assert main_text(f"<div {mark}><nav>Home</nav><article><p>{LONG}</p><p>Short.</p></article>{rest}</div>") == f"{LONG}\n\nShort."
    assert main_text(f"<div {mark}><p>{LONG}</p></div><div class=ad>{LONG[:90]}</div>") == LONG
    assert main_text(f"<article>{LONG}</article><div class=related><article>{LONG}</article></div>") == LONG


def test_link_lists_and_opinions_are_not_the_article():
    links = "".join(f"<li><a href=x>Another story about number {i}</a></li>" for i in range(4))
    article = f"<article><p>{LONG}</p><p><a>One source</a></p><p>{LONG}</p><h3>More</h3><ul>{links}</ul></article>"
    opinions = f"<div class='user-opinions'><p>{LONG}</p><p>Yes.</p></div>"
    assert main_text(article + opinions) == f"{LONG}\n\nOne source\n\n{LONG}"
    # Without an article element the rules alone decide.
    assert main_text(f"<div><ul>{links}</ul></div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><ul>{links}</ul>") == f"Title\n\n{LONG}\n\nShort.\n\n{LONG}"


def test_odd_rows(spark):
    rows = [("a", None, None, 1), ("a", "u", "<p>&#xD800;</p>", 2), (None, None, "<div>" * 20000 + "x", 3)]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string, text int")
    found = extract_text(pages).collect()
    assert sorted(r["text"] for r in found) == ["", "x", "�"]
    assert extract_text(pages.limit(0)).count() == 0

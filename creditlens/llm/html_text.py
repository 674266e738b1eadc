"""Main text of web pages by two passes over their blocks.

The first pass decides the clear cases. Blocks inside menus, notices, forms
and the like are boilerplate, as are blocks made of links. Long blocks with
many stop words are text. The second pass gives each undecided block the
label of its nearest decided neighbour; the borders of the page count as
boilerplate, those of an article element as text. So a short line between
paragraphs stays, and a short line between menus goes.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import slices

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    a about all an and are as at be been but by can for from had has have he her his how i if in into is it its my no
    not of on one or our she so than that the their them there they this to was we were what when which who will with
    you your
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit
    nicht noch nur oder sich sie sind so über um und von war wenn werden wie wird zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou où par pas plus
    pour qu que qui sa se ses son sont sur un une vous
    al como con de del el ella en entre era es esta este ha la las lo los más me no o para pero por que se sin sobre su
    sus también un una y ya
    che da di gli il non per più sono com do dos em mais na não os uma het een van
    """.split()
)

# Elements without readable text; their content is skipped unparsed.
_SKIPPED = "script|style|noscript|template|iframe|object|svg|math|title|textarea|canvas"
# What is never closed runs to the end of the page.
_QUOTED = r"""(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<skipped>{_SKIPPED})\b(?:{_QUOTED}|[^>"'])*+(?:>.*?</(?P=skipped)\s*>|>.*\Z|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:{_QUOTED}|[^>"'])*+)(?:>|\Z)
    |<[!?][^>]*>""",
    re.S | re.I | re.X,
)
_MARK = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b""", re.I)

_BLOCKS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul
    """.split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SPACED = frozenset(["br", "td", "th", "img", "option"])
_BOILERPLATE = frozenset("aside button dialog footer form menu nav select".split())
_ARTICLE = frozenset(["article", "main"])
# Words in class, id and role that mark parts of a page that are not its text.
_BOILERPLATE_MARKS = frozenset(
    """
    ad ads advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs captcha comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr login masthead menu menubar modal nav
    navbar navigation newsletter notice notices pagination pager popup promo promoted promotion recommended related
    replies reply search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget widgets
    """.split()
)

LONG_CHARS = 140
STOP_WORD_SHARE = 0.2
LINK_SHARE = 0.5


class Block(NamedTuple):
    text: str
    link_chars: int
    boilerplate: bool
    article: int  # number of the article element around it, 0 for none
    heading: bool


def _marked(attributes: str) -> tuple[bool, bool, bool]:
    """Whether attributes hide an element, mark it as boilerplate, or mark it as an article."""
    words: set[str] = set()
    for _, value, hidden in _MARK.findall(attributes):
        if hidden:
            return True, False, False
        words.update(re.findall("[a-z]+", value.lower()))
    return False, bool(words & _BOILERPLATE_MARKS), bool(words & _ARTICLE)


def _without_wrappers(found: list[Block], marks: list[int], outer: list[int], holders: set[int]) -> list[Block]:
    """Make blocks in marked elements boilerplate, but not for the mark of a wrapper around the text.

    ``marks`` numbers the innermost marked element around each block, 0 for
    none; ``outer`` has the one around each marked element, and ``holders``
    those right around an article. While no text is in sight, the largest
    marked element with an article, or on pages without articles the one with
    most of the text, is a wrapper (``has-sidebar``).
    """
    sizes, telling, inner = [0] * len(outer), set(), defaultdict(list)
    for block, mark in zip(found, marks):
        if not block.boilerplate:
            sizes[mark] += len(block.text)
            if block.article or _decide(block):
                telling.add(mark)
    for mark in range(len(outer) - 1, 0, -1):
        sizes[outer[mark]] += sizes[mark]
        inner[outer[mark]].append(mark)
        if mark in holders:
            holders.add(outer[mark])
    at, wrappers = 0, {0}
    while at not in telling:
        likely = [m for m in inner[at] if (m in holders if holders else 2 * sizes[m] > sizes[0])]
        if not likely:
            break
        at = max(likely, key=sizes.__getitem__)
        wrappers.add(at)
    return [b if m in wrappers else b._replace(boilerplate=True) for b, m in zip(found, marks)]


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, white space turned into single spaces."""
    found: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    # Open elements: tag, whether they are boilerplate, the numbers of their article and marked element.
    open_tags: list[tuple[str, bool, int, int]] = []
    marks: list[int] = []
    outer, holders = [0], set()
    n_open: Counter[str] = Counter()
    articles, in_link, heading, at = 0, False, False, 0

    def flush() -> None:
        if text := " ".join("".join(parts).split()):
            bad, article, mark = open_tags[-1][1:] if open_tags else (False, 0, 0)
            found.append(Block(text, len(" ".join("".join(links).split())), bad, article, heading))
            marks.append(mark)
        parts.clear()
        links.clear()

    def add(raw: str) -> None:
        parts.append(unescape(raw))
        if in_link:
            links.append(parts[-1])

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in _BLOCKS:
            flush()
            heading = tag in _HEADINGS and not token["close"]
        elif tag in _SPACED:
            parts.append(" ")
        if tag == "a":
            in_link = not token["close"]
        elif token["close"]:
            if n_open[tag]:
                flush()
                while open_tags:
                    closed = open_tags.pop()[0]
                    n_open[closed] -= 1
                    if closed == tag:
                        break
        elif tag not in _VOID and (tag in _BLOCKS or tag in _BOILERPLATE or token["attributes"]):
            if tag in _BLOCKS and open_tags and open_tags[-1][0] == "p":
                n_open[open_tags.pop()[0]] -= 1
            bad, article, mark = open_tags[-1][1:] if open_tags else (False, 0, 0)
            hidden, mark_bad, mark_article = _marked(token["attributes"]) if token["attributes"] else (False, False, False)
            if tag in _ARTICLE or mark_article:
                articles += 1
                article = articles
                holders.add(mark)
            elif tag not in ("html", "body"):
                bad = bad or hidden or tag in _BOILERPLATE or tag == "header" and not article
                if mark_bad and not bad:
                    outer.append(mark)
                    mark = len(outer) - 1
            if (bad, mark) != ((open_tags[-1][1], open_tags[-1][3]) if open_tags else (False, 0)):
                flush()
            open_tags.append((tag, bad, article, mark))
            n_open[tag] += 1
    if at < len(html):
        add(html[at:])
    flush()
    return _without_wrappers(found, marks, outer, holders)


def _decide(block: Block) -> bool | None:
    """Text, boilerplate, or None where a block alone does not tell."""
    if block.boilerplate or block.link_chars > LINK_SHARE * len(block.text) and not block.article:
        return False
    if len(block.text) >= LONG_CHARS:
        words = re.findall(r"\w+", block.text.lower())
        if sum(w in STOP_WORDS for w in words) >= STOP_WORD_SHARE * len(words):
            return True
    return None


def _nearest(labels: list[bool | None], headings: list[bool], border: bool) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; headings go with what follows."""
    following, after = (len(labels), border), []
    for i in range(len(labels) - 1, -1, -1):
        if labels[i] is not None:
            following = (i, labels[i])
        after.append(following)
    before, out = (-1, border), []
    for i, (label, heading, (at, next_label)) in enumerate(zip(labels, headings, reversed(after))):
        if label is not None:
            before = (i, label)
        elif heading or at - i < i - before[0]:
            label = next_label
        else:
            label = before[1] and (next_label or at - i > i - before[0])
        out.append(label)
    return out


def _in_articles(page: list[Block], labels: list[bool | None]) -> list[bool | None]:
    """What the place of an article tells about undecided links in it and about text after it.

    Two or more blocks of links in a row are a list of other pages; a single
    one may be part of the text. Text that follows an article with clear text
    is not its own: readers' opinions, or other stories.
    """
    links = [block.article > 0 and block.link_chars > LINK_SHARE * len(block.text) for block in page]
    labels = [False if link and (before or after) else label for label, link, before, after in zip(labels, links, [False, *links], [*links[1:], False])]
    telling = {block.article for block, label in zip(page, labels) if label and block.article}
    end = max((i for i, block in enumerate(page) if block.article in telling), default=len(page))
    return [False if i > end and not block.article else label for i, (block, label) in enumerate(zip(page, labels))]


def main_text(html: str | None) -> str:
    """The text blocks of a page that are its article, joined by empty lines."""
    page = [block for block in blocks(html or "") if not block.boilerplate or not block.article]
    labels = _in_articles(page, [_decide(block) for block in page])
    if not any(labels) and not any(block.article for block in page):
        # Without an article element or a clear block of text, what is undecided is the text.
        labels = [label is None for label in labels]
    kept: list[str] = []
    for article, group in groupby(range(len(page)), key=lambda i: page[i].article):
        at = list(group)
        found = _nearest([labels[i] for i in at], [page[i].heading for i in at], article > 0)
        kept += [page[i].text for i, label in zip(at, found) if label]
    return "\n\n".join(kept)


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    One row per input row. A null, empty or textless page gives an empty
    text. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by an empty line. Other columns
    are not read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            # Numeric references may name lone surrogates, which are no characters.
            texts = [main_text(h).encode("utf-8", "replace").decode() for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    columns = [F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")]
    table = pages.select(*columns)
    return table.mapInArrow(rows, f"page_id {table.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")

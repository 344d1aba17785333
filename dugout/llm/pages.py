"""Main text of web pages, by markup and by differencing against the nearest unlike page.

Pages are sorted by host and URL path, so a page's neighbour most likely shares
its template. Menus, footers, adverts and the like are left out by their markup.
The other lines are aligned by longest common subsequence with those of the
nearest pages that are not other versions of the same text, and shared lines are
deleted as template text. An article element holds main text, in which some
articles may well share a sentence. So there a line is only deleted if all of
the nearest articles have it, as they do a site's standing notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_NOT_MAIN = set("head title script style noscript template nav footer aside form button select textarea menu dialog iframe svg object".split())
_NOT_MAIN_NAMES = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie footer header menu
nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored subscribe""".split())
_SEPARATE = {"comment", "comments", "related"}
"""Parts that hold articles of their own, which are not the page's."""
_CLOSES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
"""Elements that end where the next of their kind begins, and the elements around them that keep them apart."""
_Page = tuple[int, str, list[str]]
"""A page's id, URL and text lines."""
_SPACE = re.compile(r"\s+")
_MAIN, _OPEN = 2, 1
_SHOWN, _HIDDEN_AROUND, _HIDDEN = 0, 1, 2
"""What is hidden around an article, such as by a form or a class name that spans the page, doesn't hide the article."""
NEAR_COPY = 0.9
"""Neighbours with at least this share of text in common are always versions of one page."""
SAME_ARTICLE = 0.5
"""Neighbouring articles with at least this share of text in common are versions of one."""
NEAR_ARTICLES = 6
"""So many of the nearest other articles must share a line for it to be template text."""


class _Lines(HTMLParser):
    """Collects (kind, text) of each block outside menus, adverts and the like."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool]] = []  # tag, hidden, inside an article
        self.text: list[str] = []
        self.lines: list[tuple[int, str]] = []

    def _end_block(self) -> None:
        line = _SPACE.sub(" ", "".join(self.text)).strip()
        if line:
            self.lines.append((_MAIN if self.stack and self.stack[-1][2] else _OPEN, line))
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag in _INLINE:
            if tag == "br":
                self.text.append(" ")
            if tag in _VOID or not any(name in ("class", "id", "role") for name, _ in attrs):
                return
        else:
            self._end_block()
            self._close_before(tag)
            if tag in _VOID:
                return
        hidden, main = self.stack[-1][1:] if self.stack else (_SHOWN, False)
        names = {w for name, value in attrs if name in ("class", "id", "role") for w in re.split(r"[^a-z]+", (value or "").lower())}
        article = tag in ("article", "main")
        if article and hidden == _HIDDEN_AROUND:
            hidden = _SHOWN
        if tag in _NOT_MAIN - {"form"} or names & _SEPARATE:
            hidden = _HIDDEN
        elif (tag == "form" or (tag == "header" and not main) or names & _NOT_MAIN_NAMES) and tag not in ("html", "body"):
            hidden = max(hidden, _HIDDEN if main or article else _HIDDEN_AROUND)
        self.stack.append((tag, hidden, main or article))

    def _close_before(self, tag: str) -> None:
        """End the paragraph, or the item of the same kind, that HTML lets a new block end."""
        apart = _CLOSES.get(tag, ())
        for i in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[i][0]
            if open_tag == "p" or (apart and open_tag == tag):
                del self.stack[i:]
            elif open_tag in apart or (not apart and open_tag not in _INLINE):
                return

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._end_block()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if not (self.stack and self.stack[-1][1]):
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[int, str]]:
    """The page's text lines; only those of article elements if it has any."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    main = [line for line in parser.lines if line[0] == _MAIN]
    return main or parser.lines


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Positions in lines of a longest common subsequence with other."""
    known = set(lines)
    other = [line for line in other if line in known]
    places: dict[str, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    common = [i for i, line in enumerate(lines) if line in places]
    # A row has a zero bit where the subsequence grows with other's next line, so a step handles all of other at once.
    full = (1 << len(other)) - 1
    rows = [full]
    for i in common:
        match = rows[-1] & places[lines[i]]
        rows.append(((rows[-1] + match) | (rows[-1] - match)) & full)
    found, i, j = set(), len(common), len(other)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if rows[i] >> (j - 1) & 1:
            found.add(common[i])
            j -= 1
    return found


def _common_share(lines: list[str], other: list[str]) -> float:
    """The share of the longer page's text that lies in lines common to both."""
    return sum(len(lines[i]) for i in shared_lines(lines, other)) / max(sum(map(len, lines)), sum(map(len, other)))


def without_template(pages: list[list[str]]) -> list[list[str]]:
    """The lines of a host's sorted pages, without those shared with the nearest page of another text.

    What the least alike neighbours have in common counts as template.
    Neighbours are versions of one text if they share over half of the rest too.
    """
    common = [_common_share(a, b) for a, b in zip(pages, pages[1:])]
    template = min(common) if len(common) > 1 else 0.0
    same = min((1 + template) / 2, NEAR_COPY)
    starts = [0, *(i + 1 for i, share in enumerate(common) if share < same), len(pages)]
    out = []
    for first, end in zip(starts, starts[1:]):
        for i in range(first, end):
            near = first - 1 if first and (end == len(pages) or i - first < end - i) else end
            shared = shared_lines(pages[i], pages[near]) if near < len(pages) else ()
            out.append([line for k, line in enumerate(pages[i]) if k not in shared] if len(shared) < len(pages[i]) else pages[i])
    return out


def _versions(pages: Iterable[_Page]) -> Iterator[list[_Page]]:
    """Neighbouring pages that are versions of one article, together."""
    same: list[_Page] = []
    for page in pages:
        if same and _common_share(same[-1][2], page[2]) < SAME_ARTICLE:
            yield same
            same = []
        same.append(page)
    if same:
        yield same


def _without_shared(pages: list[_Page], others: list[list[str]]) -> Iterator[_Page]:
    for page_id, url, lines in pages:
        template = set(range(len(lines))) if len(others) == NEAR_ARTICLES else set()
        for other in others:
            template = template and template & shared_lines(lines, other)
        yield page_id, url, [line for k, line in enumerate(lines) if k not in template] if len(template) < len(lines) else lines


def without_notices(pages: Iterable[_Page]) -> Iterator[_Page]:
    """A host's sorted articles, without the lines that all of the nearest other articles have too."""
    near: list[list[_Page]] = []
    done = 0
    others = lambda i: [versions[-1][2] for k, versions in enumerate(near) if k != i]
    for versions in _versions(pages):
        near.append(versions)
        if len(near) > NEAR_ARTICLES + 1:
            del near[0]
            done -= 1
        while len(near) > NEAR_ARTICLES and done <= NEAR_ARTICLES // 2:
            yield from _without_shared(near[done], others(done))
            done += 1
    for i in range(done, len(near)):
        yield from _without_shared(near[i], others(i))


def _articles(pages: Iterable, others: list[_Page], empty: list[tuple[int, str]]) -> Iterator[_Page]:
    """The pages with an article element; others and empty take the rest."""
    for r in pages:
        lines = page_lines(r.html)
        if not lines:
            empty.append((r.page_id, r.url))
        elif lines[0][0] == _OPEN:
            others.append((r.page_id, r.url, [text for _, text in lines]))
        else:
            yield r.page_id, r.url, [text for _, text in lines]


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, str, str]]:
    """Rows come sorted. Pages without an article element are held until their host ends."""
    rows = chain.from_iterable(b.itertuples() for b in batches)
    for _, pages in groupby(rows, key=lambda r: r.host):
        others, empty = [], []
        for page_id, url, texts in without_notices(_articles(pages, others, empty)):
            yield page_id, url, "\n".join(texts)
        for (page_id, url, _), texts in zip(others, without_template([texts for *_, texts in others])):
            yield page_id, url, "\n".join(texts)
        for page_id, url in empty:
            yield page_id, url, ""


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out, size = [], 0
    for row in _texts(batches):
        out.append(row)
        size += len(row[2])
        if size > 4 << 20:
            yield pd.DataFrame(out, columns=["page_id", "url", "text"])
            out, size = [], 0
    yield pd.DataFrame(out, columns=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; text is empty where the page has none.

    pages: page_id, url, html; other columns are ignored. A null html is empty.
    Pages without a URL count as one host. Repeated pages are each returned.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[^:/]*://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^[^:/]*://[^/?#]*([^?#]*)", 1), F.lit(""))
    near = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"), path.alias("path"))
    ordered = near.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInPandas(_extract, "page_id long, url string, text string")

"""Main text of web pages by composite text density.

Each element's density is its number of characters per tag, lowered where many of
them are link text.  Articles are where the densities of an element's children
add up to most; menus, adverts and the like are left out by their names first,
unless they are wrappers that the article itself is in.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from trajframe.llm.storage import with_columns

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp script small span strike strong style sub sup time tt u var wbr".split())
#: What is between the tags of these isn't markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: An element on the left ends where one on the right begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option", "optgroup"}}

#: Elements that never belong to an article's text, but for an article's own header.
CLUTTER = frozenset("aside audio button canvas dialog footer head header iframe menu nav noscript object script select style svg template textarea title video".split())
#: Words in an element's class, id or role that say the same, unless the article is in it.
CLUTTER_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted recommended related"
    " replies responses search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
ARTICLE = frozenset(["article", "main"])
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())


@dataclass
class Page:
    """The elements of a page in page order, and the pieces of text in them.

    ``ends[i]`` is the first element after ``i`` that isn't inside it.  Each
    piece has its element and block; those in ``clutter`` elements are apart.
    """

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    clutter: list[bool] = field(default_factory=lambda: [False])
    ends: list[int] = field(default_factory=lambda: [0])
    pieces: list[tuple[int, int, str]] = field(default_factory=list)
    clutter_pieces: list[tuple[int, int, str]] = field(default_factory=list)


def _is_named_clutter(tag: str, attributes: str) -> bool:
    if tag == "form":
        return True
    if tag in ("html", "body", *ARTICLE) and "comment" not in attributes:
        return False
    # The id of a heading or paragraph is the target of links to it and says what it is about.
    telling = ("class", "role") if tag in PROSE else ("class", "id", "role")
    names = " ".join("".join(value) for name, *value in ATTRIBUTE.findall(attributes) if name.lower() in telling)
    return not CLUTTER_NAMES.isdisjoint(re.split(r"[^a-z]+", names.lower()))


def _drop_named_clutter(page: Page, named: list[int]) -> None:
    """Make clutter of the ``named`` elements, except wrappers.

    A wrapper has an article or main element or most of the page's text in it.
    Adverts and teasers can have that too, next to a short article: nothing is
    a wrapper if an article outside it, or most of one around it, would remain.
    """
    n = len(page.tags)
    marked, chars, holds = [False] * n, [0] * n, [False] * n
    for k in named:
        marked[k] = True
    for element, _, piece in page.pieces:
        chars[element] += len(piece.strip())
    for k in range(n - 1, 0, -1):
        chars[page.parents[k]] += chars[k]
        holds[k] = holds[k] or page.tags[k] in ARTICLE and not marked[k] and chars[k] > 0
        holds[page.parents[k]] |= holds[k]
    within = [0] * n
    for k in range(1, n):
        within[k] = k if marked[k] else within[page.parents[k]]
    articles = [k for k in range(1, n) if page.tags[k] in ARTICLE and not marked[k] and not page.clutter[k]]

    def remains(article: int, without: int) -> bool:
        around = within[article]
        if around and not around < without < page.ends[around]:
            return False
        return chars[article] > 2 * chars[without] * (article < without < page.ends[article])

    for k in named:
        if (holds[k] or 2 * chars[k] > chars[0]) and not any(remains(article, k) for article in articles):
            marked[k] = False
    for k in range(1, n):
        page.clutter[k] = page.clutter[k] or marked[k] or page.clutter[page.parents[k]]
    page.clutter_pieces += [piece for piece in page.pieces if page.clutter[piece[0]]]
    page.pieces = [piece for piece in page.pieces if not page.clutter[piece[0]]]


def parse(html: str) -> Page:
    """Read a page as browsers do in the common cases, whatever tags are missing or left over."""
    page, open_, block, at = Page(), [0], 0, 0
    named: list[int] = []

    def close(depth: int) -> None:
        for element in open_[depth:]:
            page.ends[element] = len(page.tags)
        del open_[depth:]

    def text(piece: str) -> None:
        if piece and page.tags[open_[-1]] not in RAW:
            (page.clutter_pieces if page.clutter[open_[-1]] else page.pieces).append((open_[-1], block, piece))

    while match := MARKUP.search(html, at):
        text(html[at : match.start()])
        at = match.end()
        closing, tag, attributes = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not tag:
            continue
        tag = tag.lower()
        block += tag not in INLINE
        if closing:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if page.tags[open_[k]] == tag), 0)
            if depth:
                close(depth)
            continue
        for depth in range(len(open_) - 1, 0, -1):
            outer = page.tags[open_[depth]]
            if outer == "p" and tag not in INLINE or tag in ENDED_BY.get(outer, ()):
                close(depth)
            elif outer not in INLINE and outer not in ENDED_BY:
                break
        page.tags.append(tag)
        page.parents.append(open_[-1])
        own_header = tag == "header" and any(page.tags[k] == "article" for k in open_)
        page.clutter.append(page.clutter[open_[-1]] or tag in CLUTTER and not own_header)
        if not page.clutter[-1] and not own_header and _is_named_clutter(tag, attributes):
            named.append(len(page.tags) - 1)
        page.ends.append(len(page.tags))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(html, at)
            at = end.start() if end else len(html)
        if tag not in VOID:
            open_.append(len(page.tags) - 1)
        elif tag == "br":
            text(" ")
    text(html[at:])
    close(0)
    if named:
        _drop_named_clutter(page, named)
    return page


def densities(page: Page, with_clutter: bool = False) -> list[float]:
    """Composite text density of each element, without the clutter in it or with it."""
    n = len(page.tags)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for k in range(1, n):
        in_link[k] = in_link[page.parents[k]] or page.tags[k] == "a"
    for element, _, piece in page.pieces + page.clutter_pieces * with_clutter:
        chars[element] += len(piece.strip())
        link_chars[element] += len(piece.strip()) * in_link[element]
    for k in range(n - 1, 0, -1):
        if with_clutter or not page.clutter[k]:
            up = page.parents[k]
            chars[up] += chars[k]
            link_chars[up] += link_chars[k]
            tags[up] += tags[k] + 1
            link_tags[up] += link_tags[k] + (page.tags[k] == "a")
    in_links = link_chars[0] / max(chars[0], 1)
    out = []
    for c, lc, t, lt in zip(chars, link_chars, tags, link_tags, strict=True):
        if not c:
            out.append(0.0)
            continue
        base = math.log(c / max(c - lc, 1) * lc + in_links * c + math.e)
        out.append(c / max(t, 1) * math.log(c / max(lc, 1) * max(t, 1) / max(lt, 1) + 1) / math.log(base + 1))
    return out


def article_pieces(page: Page) -> list[tuple[int, int, str]]:
    """The pieces of text that belong to the article.

    The article is around the element whose children's densities have the
    largest sum: the article or main element that this is in or else, as
    articles may be spread over several blocks, the innermost block around it
    and everything that is as dense as the least dense element on the way
    from it to the body.  Clutter counts there, as text without it is all about
    as dense; a page with neither clutter nor links is all article.  Lines
    between the blocks stay unless they are mostly links.
    """
    density = densities(page)
    sums = [0.0] * len(density)
    for k in range(1, len(density)):
        sums[page.parents[k]] += density[k]
    best = max(range(len(sums)), key=lambda k: (sums[k], density[k]))
    path = [best]
    while path[-1] > 0:
        path.append(page.parents[path[-1]])
    chosen = [False] * len(density)

    def choose(element: int) -> int:
        end = max(page.ends[element], element + 1)
        chosen[element:end] = [True] * (end - element)
        return end

    articles = [k for k in path if page.tags[k] in ARTICLE]
    if articles:
        choose(next((k for k in articles if page.tags[k] == "article"), articles[0]))
        return [piece for piece in page.pieces if chosen[piece[0]]]
    block = next((k for k in path if page.tags[k] in ("div", "section", "td")), best)
    threshold = 0.0
    if page.clutter_pieces or "a" in page.tags:
        whole = densities(page, with_clutter=True)
        threshold = min(min(density[k], whole[k]) for k in path if page.tags[k] not in ("", "html") or k == best)
    outer, k = set(path[path.index(block) + 1 :]), 0
    while k < len(density):
        if k in outer:
            k += 1
        elif k == block or density[k] >= threshold:
            k = choose(k)
        else:
            k = max(page.ends[k], k + 1)
    loose = [k in outer for k in range(len(density))]
    for k in range(1, len(density)):
        loose[k] |= loose[page.parents[k]] and page.tags[k] in INLINE and page.tags[k] != "a"
    between: dict[int, int] = {}
    for element, line, piece in page.pieces:
        between[line] = between.get(line, 0) + len(piece.strip()) * (1 if loose[element] else -1)
    return [piece for piece in page.pieces if chosen[piece[0]] or between[piece[1]] > 0]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one to a line."""
    page = parse(html or "")
    if not page.pieces:
        return ""
    blocks: dict[int, list[str]] = {}
    for _, block, piece in article_pieces(page):
        blocks.setdefault(block, []).append(piece)
    lines = (" ".join(unescape("".join(pieces)).split()) for pieces in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_column: str = "html", result_column: str = "text") -> DataFrame:
    """Add the main text of each page; it is empty for null and empty pages and those without text."""

    def extract(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(html.as_py()) for html in batch.column(0)], pa.string())]

    return with_columns(pages, [html_column], f"`{result_column}` string", extract)

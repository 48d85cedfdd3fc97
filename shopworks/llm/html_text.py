"""Main text of web pages by their line-block distribution."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Markup: comments, declarations, and tags with their name and attributes. A quote opens a value only after '='.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S)

#: Elements whose content is no markup, up to their end tag.
RAW = frozenset("script style noscript template textarea title iframe svg math object".split())

#: Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search section summary table tbody "
    "tfoot thead tr ul".split()
)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that an element of the same kind, or a new block for a paragraph, closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "option": {"option"}, "p": BLOCKS}

#: Elements that never hold a page's main text.
ASIDE = frozenset("aside button dialog footer form head menu nav search select".split())

ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())

#: Words of a class or id that mark menus, notices, adverts, forms, comments and the like.
NAMES = (
    "ad|ads|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|gdpr|login|"
    "masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|promotion|related|replies|respond|"
    "share|sharing|sidebar|signup|skip|social|sponsor|sponsored|subscribe|teaser|toolbar|topbar"
)

#: Classes such as has-sidebar describe a layout, and page builders call every part of a page a widget of theirs.
MARKED = re.compile(
    rf"(?!(?:has|no|with|without)[-_])(?:(?:[a-z]+[-_]+)?(?:{NAMES})|(?:{NAMES}|widget)(?:[-_]+\w+)+|widget|(?:site|page|top|main)[-_]?header|header)"
)
COMMENTS = re.compile(r"(?:[a-z]+[-_]+)?(?:comments?|disqus|replies|respond)(?:[-_]+\w+)*")

#: An attribute's name, and its value in double, single or no quotes.
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

#: Lines of the sliding window, and the characters in a window at which the text of an unmarked page surges.
WINDOW = 3
SURGE = 80


@dataclass(slots=True)
class Element:
    """An element with what it holds: characters outside links, and the article and main elements below it."""

    name: str
    attributes: str
    text: int
    articles: int


def _parse(html: str) -> tuple[list[tuple[str, str, int, Element | None]], int]:
    """A page as steps, and its characters outside links.

    A step is the text before a tag, the tag's name, the number of open elements that the tag ends, and the
    element that it opens, if any.
    """
    steps: list[tuple[str, str, int, Element | None]] = []
    stack: list[Element] = []
    seen = articles = links = at = 0

    def close(n: int) -> None:
        nonlocal links
        for _ in range(n):
            element = stack.pop()
            element.text, element.articles = seen - element.text, articles - element.articles
            links -= element.name == "a"

    size = len(html)
    while at < size:
        tag = TAG.search(html, at)
        text = html[at : tag.start() if tag else size]
        if text and not links:
            seen += len(text.strip())
        at, name = (tag.end(), (tag[2] or "").lower()) if tag else (size, "")
        ended, opened = 0, None
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at, name = end.end() if end else size, ""
        elif name and tag[1]:
            ended = next((i for i, x in enumerate(reversed(stack), 1) if x.name == name), 0)
            close(ended)
        elif name and name not in VOID and not tag[3].endswith("/"):
            while stack and name in CLOSED_BY.get(stack[-1].name, ()):
                close(1)
                ended += 1
            articles += name in ("article", "main")
            opened = Element(name, tag[3], seen, articles)
            stack.append(opened)
            links += name == "a"
        steps.append((text, name, ended, opened))
    close(len(stack))
    return steps, seen


def _is_aside(element: Element, around: set[str], page_text: int) -> bool:
    """Whether an element is no part of the main text; ``around`` names the article and main elements it is in.

    Forms and class names often wrap a whole page. They don't count if the element holds an article, other than
    the comments in one, or most of the page's text.
    """
    name = element.name
    if name in ASIDE and name != "form" or name == "header" and not around:
        return True
    marked, comments = name == "form", False
    if element.attributes and name not in ("html", "body", "main"):
        for key, *values in ATTRIBUTE.findall(element.attributes):
            value, key = "".join(values).lower(), key.lower()
            if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in ROLES:
                return True
            if key in ("class", "id"):
                words = value.split()
                if name == "article":
                    words = [w for w in words if w.startswith("comment")]
                marked = marked or any(map(MARKED.fullmatch, words))
                comments = comments or any(map(COMMENTS.fullmatch, words))
    if not marked:
        return False
    if "article" in around:
        return comments or 2 * element.text <= page_text
    return not element.articles and 2 * element.text <= page_text


def lines_of(html: str) -> Iterator[tuple[str, int, bool]]:
    """The lines of a page without their markup: text, length outside links, and if an article holds it.

    A line is the text between two block elements, with character references decoded and white space turned
    into single spaces. The content of menus, adverts, forms and the like gives one empty line.
    """
    stack: list[tuple[str, bool, bool, bool]] = []  # name, and whether it is an aside, an article or a link
    buffer: list[str] = []
    linked = 0
    aside = article = link = False

    def line() -> tuple[str, int, bool]:
        nonlocal linked
        text = " ".join(unescape("".join(buffer)).split())
        out = text, max(0, len(text) - linked), article
        buffer.clear()
        linked = 0
        return out

    steps, page_text = _parse(html)
    for text, name, ended, opened in steps:
        if text and not aside:
            buffer.append(text)
            if link:
                linked += len(text)
        if name in BLOCKS and buffer:
            yield line()
        elif name in ("br", "td", "th"):
            buffer.append(" ")
        if ended:
            del stack[-ended:]
        if opened:
            around = {x[0] for x in stack if x[2]}
            own = not any(x[1] for x in stack) and _is_aside(opened, around, page_text)
            if own:
                if buffer:
                    yield line()
                yield "", 0, article
            stack.append((name, own, name in ("article", "main") and not own, name == "a"))
        if ended or opened:
            aside, article, link = (any(x[i] for x in stack) for i in (1, 2, 3))
    if buffer:
        yield line()


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks in page order and joined by line feeds; empty if there is none.

    The text lengths of the lines are summed over sliding windows. The main text begins where the sums
    surge and ends where they dive. If the page marks an article, only the lines in it have a length and any
    text is a surge, so that short paragraphs stay; on other pages a surge needs ``SURGE`` characters
    outside links, or half the largest sum if that is less, and all lines of the surging windows are kept. So
    are the lines between two surges, such as verse or lists, but for ``WINDOW`` or more in a row that are mostly links.
    """
    lines = list(lines_of(html or ""))
    if not lines:
        return ""
    marked = any(inside and text for text, _, inside in lines)
    lengths = np.array([len(text) * inside if marked else length for text, length, inside in lines])
    sums = np.convolve(lengths, np.ones(WINDOW, int))  # of the windows that end at each line
    surges = sums >= (1 if marked else max(1, min(SURGE, sums.max() // 2)))
    covered = np.zeros(len(lines), bool)
    filled = np.flatnonzero(lengths)
    for end in np.flatnonzero(surges).tolist():  # from the first to the last line of the window that has a length
        first, last = np.searchsorted(filled, (end - WINDOW + 1, end + 1))
        covered[filled[first] : filled[last - 1] + 1] = True
    if not marked and covered.any():
        start, stop = np.flatnonzero(covered)[[0, -1]].tolist()
        between = [i for i in range(start, stop + 1) if lines[i][0]]
        for links, run in groupby(between, lambda i: 2 * lines[i][1] < len(lines[i][0])):
            run = list(run)
            if not links or len(run) < WINDOW:
                covered[run] = True
    return "\n".join(text for (text, _, inside), keep in zip(lines, covered) if keep and text and (inside or not marked))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Put the main text of every page, ``text``, and its code points, ``n_chars``, in place of ``html``.

    Input columns of these names are replaced. A null or empty page has an empty text. Repeated rows are kept.
    """
    kept = [f for f in pages.schema.fields if f.name not in (html, "text", "n_chars")]
    schema = StructType([*kept, StructField("text", StringType()), StructField("n_chars", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(html)]
            columns = [*(batch.column(f.name) for f in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return pages.select(*[f.name for f in kept], html).mapInArrow(run, schema)

"""The main text of web pages by line-block distribution.

Markup is stripped so that each block element becomes a line of text, and the lengths of the
lines, without link texts, are summed over a sliding window.  Main text begins where the sums surge
and ends where they dive to nothing, as in a list of links.  Short text before the next dive on
either side, like a headline, belongs to it.  Characters within an ``article`` or ``main`` element
count several times, and link texts there count too, but text outside it can surge as well.
Elsewhere, link texts count in paragraphs that are as long as prose.

Scripts and what is marked as a menu, header, footer, sidebar, notice, advert or reader comment leave
no text, unless the page's ``main`` element stands in it.  Forms, and parts named after what
often wraps a whole page, leave none unless they hold most of the page's text.

Character references are decoded, white space in a line becomes one space, and lines are
joined by one space.  Null or empty pages and pages without text give an empty text, and
repeated rows a row each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines in a window, and characters in it that make a surge.
WINDOW_LINES = 3
SURGE_CHARS = 80
#: How much more a character counts in an ``article`` or ``main`` element, where link texts count too.
MAIN_WEIGHT = 4

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What ends an element whose end tag may be missing; any block ends ``p`` and ``head``.
_ENDED_BY = {name: frozenset(ends.split()) for names, ends in (
    ("li", "li"), ("dt dd", "dt dd"), ("option", "option"), ("td th", "td th tr thead tbody tfoot"), ("tr", "tr thead tbody tfoot"),
    ("thead tbody tfoot", "thead tbody tfoot")) for name in names.split()}
_ASIDE = frozenset("nav footer aside button dialog menu head".split())
_MAIN = frozenset(("article", "main"))
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Whole names in a class, id or role that mark what is not main text.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs complementary consent contentinfo disqus footer "
    "menu modal nav navbar navigation newsletter notice pagination popup promo promoted replies respond sidebar sponsor sponsored subscribe "
    "ad-banner ad-container adsbygoogle main-menu main-navigation nav-links nav-menu related-posts search-form share-buttons "
    "site-footer site-navigation social-links widget-area".split())
#: Names of the same kind that also occur on what holds the whole page.
_WRAPPER_NAMES = frozenset("banner related search share sharing social toolbar widget".split())
#: Reader comments and cookie notices, whatever else is in the name, except for names that tell a page's state.
_COMMENT_NAME = re.compile(r"(?!has-|no-|with-|without-)(?:\w+-)*(?:comments?|cookies?)(?:-(?!open\b|closed\b|enabled\b|disabled\b|count\b)\w+)*")
#: How sure it is that an element isn't main text.
_WRAPPER, _HIDDEN = 1, 2


def _hides(name: str, more: str, in_main: bool) -> int:
    """Whether an element leaves no text (``_HIDDEN``), none unless it holds most (``_WRAPPER``), or all (0)."""
    if name == "main" or name in ("body", "html"):
        return 0
    if name in _ASIDE or name == "header" and not in_main:
        return _HIDDEN
    words = [word for _, value in _NAMES.findall(more) for word in value.strip("\"'").lower().replace("_", "-").split()] if "=" in more else []
    if any(_COMMENT_NAME.fullmatch(word) for word in words):
        return _HIDDEN
    if name == "article":
        return 0
    if any(word in _ASIDE_NAMES for word in words):
        return _HIDDEN
    return _WRAPPER if name == "form" or any(word in _WRAPPER_NAMES for word in words) else 0


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """A page's lines of text, and of each how many characters count towards main text."""
    lines, weights = [], []
    text, links = [], 0
    opened: list[str] = []  # elements around the current place that have to be closed
    open_count: Counter[str] = Counter()
    hiding: list[tuple[int, int, int]] = []  # of those that may hide their text, depth, lines before them and how sure it is
    wrappers: list[tuple[int, int]] = []  # lines of elements that stay only if they hold most of the text
    link_depth, at = -1, 0  # elements around the current link, -1 outside of links

    def end_line() -> None:
        nonlocal links
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            lines.append(line)
            if open_count["article"] or open_count["main"]:
                weights.append(len(line) * MAIN_WEIGHT)
            elif open_count["p"] and 2 * len(line) >= SURGE_CHARS:
                weights.append(len(line))
            else:
                weights.append(max(len(line) - links, 0))
        links = 0

    def close(depth: int) -> None:
        """Close all elements below ``depth``; what stood in hidden ones goes."""
        nonlocal link_depth
        if text and (hiding and hiding[-1][0] > depth or any(name not in _INLINE for name in opened[depth:])):
            end_line()
        while len(opened) > depth:
            open_count[opened.pop()] -= 1
        if link_depth > depth:
            link_depth = -1
        while hiding and hiding[-1][0] > depth:
            _, before, sure = hiding.pop()
            if sure == _WRAPPER:
                wrappers.append((before, len(lines)))
                continue
            del lines[before:], weights[before:]
            while wrappers and wrappers[-1][1] > before:
                wrappers.pop()

    def add(piece: str) -> None:
        nonlocal links
        if piece:
            text.append(piece)
            if link_depth >= 0 and opened[-1:] != ["h1"]:
                links += len(unescape(piece).strip())

    for tag in _MARKUP.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        in_main = open_count["article"] + open_count["main"] > 0
        hides = 0 if tag["close"] or name in _EMPTY else _hides(name, tag["more"], in_main)
        if name not in _INLINE or hides:
            end_line()
        if name == "a":
            is_link = not tag["close"] and ("=" not in tag["more"] or "href" in tag["more"].lower())  # others only mark a place
            link_depth = len(opened) if is_link else -1
        if name in _EMPTY:
            continue
        if tag["close"]:
            if open_count[name]:
                depth = len(opened) - 1
                while opened[depth] != name:
                    depth -= 1
                close(depth)
            continue
        if name in _INLINE and not hides and name not in ("span", "label"):
            continue
        while name not in _INLINE and opened and (opened[-1] in ("p", "head") or name in _ENDED_BY.get(opened[-1], ())):
            close(len(opened) - 1)
        if hides:
            hiding.append((len(opened) + 1, len(lines), hides))
        opened.append(name)
        open_count[name] += 1
        if name == "main":
            hiding.clear()
    add(html[at:])
    end_line()
    close(0)

    sums = [0, *accumulate(weights)]
    kept = [True] * len(lines)
    for low, high in wrappers:
        held = sums[high] - sums[low]
        if held < SURGE_CHARS or 2 * held <= sums[-1]:
            kept[low:high] = [False] * (high - low)
    return [line for line, keep in zip(lines, kept) if keep], [weight for weight, keep in zip(weights, kept) if keep]


def main_text(html: str | None) -> str:
    """The text between the points where line lengths surge and where they dive."""
    lines, weights = page_lines(html or "")
    runs, start, peak = [], None, 0
    for i in range(len(lines) + 1):
        block = sum(weights[i:i + WINDOW_LINES])
        if block and start is None:
            start, peak = next(k for k in range(i, len(lines)) if weights[k]), 0
        peak = max(peak, block)
        if not block and start is not None:
            runs.append((peak, start, i))
            start = None
    least = min(max(runs, default=(0,))[0], SURGE_CHARS)
    surges = [False, *(peak >= least for peak, _, _ in runs), False]
    return " ".join(line for k, (_, start, end) in enumerate(runs) if any(surges[k:k + 3]) for line in lines[start:end])


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], text], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length."""
    return extracted(spark.read.parquet(f"{tables_dir}/pages.parquet")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

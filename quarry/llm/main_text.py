"""Main text of web pages by the maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score positive and tags
negative.  Parts that labelled pages show to lie outside the article are left
out and score nothing, so an article goes on after them however long they are.
One scan finds the contiguous region with the greatest sum.  Its blocks are
the main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample

#: Attributes up to the tag's end; only a quote right behind an equals sign opens a quoted value.  No way back, so broken tags cost no time.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*"|'[^']*')?+|[^>=<]|<(?![a-zA-Z/!]))*+"""
TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|template|svg|math|noscript|iframe|object|textarea|select)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*)({ATTRIBUTES})>|<[!?][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""\b(class|id|role)?[\w:-]*\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""", re.I)
PARTS = re.compile(r"[^a-z]+")
SPACE = re.compile(r"\s+")

#: Tags inside a line of text: they neither end a block nor hold one.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
#: Tags without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that a new tag of the same kind, or the end of their parent, closes.
OPEN_ENDED = set("p li dt dd tr td th option thead tbody tfoot".split())
#: Tags and words of class names that mark parts outside the article, until labelled pages say otherwise.
OUTSIDE = set("nav header footer aside form menu dialog button head title "
              "ad ads advert advertisement alert banner breadcrumb comment comments consent cookie cookies disclaimer footer login menu modal "
              "nav navbar navigation newsletter notice popup promo recommended related replies reply share sharing sidebar signup social "
              "sponsor sponsored subscribe widget".split())
#: Tags that hold the article; a ``header`` in them is the article's own.
ARTICLE = {"article", "main"}
#: How much the weights of a part's tag and class names must add up to below zero for it to lie outside.
OUTSIDE_WEIGHT = -1.5
#: Tags that hold any content; where they lie says nothing about the next page.
GENERIC = set("html body div section main p ul ol li table tr td h1 h2 h3 h4 h5 h6".split())
#: Weight of a tag that articles may hold: a list's only item, a link of one word, still adds to the sum.
TAG = -0.2


def names_of(tag: str, attributes: str) -> frozenset[str]:
    """The tag and the words of its class, id and role."""
    values = (m[2] or m[3] or m[4] or "" for m in NAMES.finditer(attributes) if m[1]) if attributes else ()
    return frozenset({tag} | {f".{p}" for v in values for p in PARTS.split(v.lower()) if p})


def scan(html: str) -> Iterator[tuple[str, object]]:
    """What a page holds, in order: ('text', text), ('inline', tag), ('open', names) and ('close', number of parts) of blocks, ('break', None)."""
    parts: list[str] = []
    open_tags: Counter = Counter()

    def close(n: int) -> tuple[str, int]:
        open_tags.subtract(parts[len(parts) - n:])
        del parts[len(parts) - n:]
        return "close", n

    for m in TOKENS.finditer(html):
        if m[5] is not None:
            yield "text", m[5]
        elif m[3] is None:
            if m[1] is not None:
                yield "break", None
        elif (tag := m[3].lower()) in INLINE:
            if not m[2]:
                yield "inline", tag
        elif m[2]:
            if open_tags[tag] > 0:
                yield close(next(n for n, t in enumerate(reversed(parts), 1) if t == tag))
            else:
                yield "break", None
        elif tag in VOID:
            yield "break", None
        else:
            if parts and (parts[-1] == "p" or parts[-1] == tag and tag in OPEN_ENDED):
                yield close(1)
            parts.append(tag)
            open_tags[tag] += 1
            yield "open", names_of(tag, m[4])


class PageModel:
    """Weights of tags, and of the tags and class names of parts; unknown ones follow ``OUTSIDE``."""

    def __init__(self, tags: dict[str, float] | None = None, parts: dict[str, float] | None = None):
        self.tags, self.parts = tags or {}, parts or {}

    def outside(self, names: frozenset[str], in_article: bool) -> bool:
        """Whether a part lies outside the article: its names' weights are added up, so one of them alone does not decide."""
        if in_article:
            names = names - {"header", ".header"}
        default = lambda n: 3.0 if n in ARTICLE else -2.0 if n.lstrip(".") in OUTSIDE else 0.0
        return sum(self.parts.get(n, default(n)) for n in names) < OUTSIDE_WEIGHT

    def main_text(self, html: str | None) -> str:
        """Blocks of the best region joined by one space, each with its white space turned into single spaces; empty if none."""
        best = total = 0.0
        first = start = end = 0
        blocks: list[str] = []
        line: list[str] = []

        def close() -> None:
            nonlocal total, start, best, first, end
            text = SPACE.sub(" ", unescape("".join(line))).strip()
            line.clear()
            if text:
                if total <= 0:
                    total, start = 0.0, len(blocks)
                blocks.append(text)
                total += text.count(" ") + 1
                if total > best:
                    best, first, end = total, start, len(blocks)

        for kind, value, left_out, _ in placed(scan(html or ""), self):
            if kind == "text":
                if not left_out:
                    line.append(value)
            elif kind == "inline":
                if not left_out:
                    total += self.tags.get(value, TAG)
            else:
                close()
                if kind == "open" and not left_out:
                    total += min((self.tags.get(n, TAG) for n in value if n[0] != "."), default=TAG)
        close()
        return " ".join(blocks[first:end])


def placed(events: Iterable[tuple[str, object]], model: PageModel) -> Iterator[tuple[str, object, bool, bool]]:
    """Events with whether they lie in a part left out, and whether in an article; what a part decides holds for all within."""
    stack = [(False, False)]
    for kind, value in events:
        if kind == "close":
            del stack[len(stack) - value:]
        elif kind == "open":
            left_out, in_article = stack[-1]
            stack.append((left_out or model.outside(value, in_article), in_article or bool(ARTICLE & value)))
        yield kind, value, *stack[-1]


def count_parts(pages: Iterable[str]) -> tuple[Counter, Counter]:
    """For every tag and class name, how many words lie in parts of that name outside and inside of articles."""
    found = Counter(), Counter()
    for html in pages:
        words, stack, since = [0, 0], [], {}
        events = [*scan(html)]
        for (kind, value, _, in_article) in placed([*events, ("close", sum(k == "open" for k, _ in events) - sum(v for k, v in events if k == "close"))], PageModel()):
            if kind == "text":
                words[in_article] += len(value.split())
            elif kind == "open":
                stack.append([n for n in value if n not in since])  # a name within itself counts once
                since.update({n: tuple(words) for n in stack[-1]})
            elif kind == "close":
                for names in stack[len(stack) - value:]:
                    for n in names:
                        for side, before in enumerate(since.pop(n)):
                            found[side][n] += words[side] - before
                del stack[len(stack) - value:]
    return found


def count_tags(pages: Iterable[str], parts: dict[str, float]) -> tuple[Counter, Counter]:
    """How often each tag occurs outside and inside of articles, without parts left out."""
    found = Counter(), Counter()
    for html in pages:
        for kind, value, left_out, in_article in placed(scan(html), PageModel(parts=parts)):
            if kind in ("inline", "open") and not left_out:
                found[in_article].update(t for t in ([value] if kind == "inline" else value) if t[0] != "." and t not in GENERIC)
    return found


def part_weights(outside: Counter, inside: Counter) -> dict[str, float]:
    """The logarithm of how much likelier words of each name lie in the article than others."""
    base = math.log((inside["body"] + 1.0) / (outside["body"] + 1.0))
    return {n: math.log((inside[n] + 1.0) / (outside[n] + 1.0 + 20.0 * (n.lstrip(".") in OUTSIDE))) - base
            for n in outside.keys() | inside.keys() if n not in GENERIC}


def tag_weights(outside: Counter, inside: Counter) -> dict[str, float]:
    """A tag that no article holds weighs as much as a word, any other at most ``TAG``."""
    return {t: TAG * outside[t] / (outside[t] + inside[t]) if inside[t] else -1.0 for t in outside.keys() | inside.keys()}


def fit_pages(pages: Iterable[str]) -> PageModel:
    """Weights from pages that mark their article."""
    pages = list(pages)
    parts = part_weights(*count_parts(pages))
    return PageModel(tag_weights(*count_tags(pages, parts)), parts)


def learn_pages(pages: DataFrame, id_col: str, html_col: str, most_pages: int = 500) -> PageModel:
    """``fit_pages`` of the pages with an ``article`` tag, of at most ``most_pages`` of them, chosen by a hash of the id.

    Pages are counted where they lie; only the counts of tags and class names reach the Spark driver.  Pages without an id, and
    null and empty ones, teach nothing; without marked pages general weights hold.
    """
    marked = pages.where(F.col(html_col).rlike(r"(?i)<article\b")).select(id_col, F.lit(1).alias("marked"))
    sample = labelled_sample(pages.select(id_col, html_col), marked, id_col, "marked", most_pages).select(html_col)

    def counted(count: Callable[[Iterable[str]], tuple[Counter, Counter]]) -> tuple[Counter, Counter]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for side, names in enumerate(count(html.as_py() for batch in batches for html in batch.column(0) if html.is_valid)):
                yield pa.RecordBatch.from_arrays([pa.array([side] * len(names), pa.int64()), pa.array(list(names), pa.string()),
                                                  pa.array(list(names.values()), pa.int64())], ["side", "name", "n"])

        found = Counter(), Counter()
        for side, name, n in sample.mapInArrow(run, "side long, name string, n long").groupBy("side", "name").agg(F.sum("n")).collect():
            found[side][name] = n
        return found

    parts = part_weights(*counted(count_parts))
    return PageModel(tag_weights(*counted(lambda pages: count_tags(pages, parts))), parts)


def main_text(model: PageModel, html_col: str) -> Column:
    """The main text of each page; a null or empty page has an empty one, and repeated pages have the same."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([model.main_text(p.as_py()) for p in pages], pa.string())

    return texts(F.col(html_col))

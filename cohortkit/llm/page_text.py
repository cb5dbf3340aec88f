"""Main text of web pages by composite text density.

Each element of a page gets a density: its characters per tag, lowered as links take a
larger share of them. The element whose children have the largest sum of densities holds
the article. The least density on the way from it up to the body is the threshold at which
other parts of the body count as article, too. Parts that are no article by their element
or class, such as menus and reader comments, are left out before anything is counted, unless
they are wrappers that hold the article themselves.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""", re.S)
LABEL = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
caption tbody tfoot thead tr ul""".split())
#: Start tags that end an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
HOLDERS = frozenset("ul ol dl table select".split())

DROPPED = frozenset("""head script style noscript template iframe object svg math canvas audio video button select textarea
input title""".split())
#: Parts that are no article, unless they are wrapped around it.
BESIDE = frozenset("nav footer aside dialog menu search header".split())
LANDMARKS = frozenset("article main h1".split())
#: Names and last words of names in class, id and role that mark a part as no article: a share-bar, not a share-price.
DROPPED_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion sidebar
menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer contentinfo complementary cookie cookies consent
gdpr notice notices notification alert banner popup modal overlay newsletter subscribe subscription paywall login signup
social share sharing related recommended comment comments commentlist reply replies disqus respond responses toolbar
widget skip search form""".split())
#: Words that mark it wherever they stand in a name.
CLEAR_WORDS = frozenset("comment comments commentlist disqus sidebar breadcrumb breadcrumbs advertisement".split())
#: Last words of names that tell only where or how a part is laid out.
LAYOUT_WORDS = frozenset("""left right top bottom inner outer wrap wrapper container box block list item items section area panel
group row column content body slot unit bar link links posts articles stories button buttons""".split())
WHOLE = frozenset("html body main article".split())


def _role(tag: str, attributes: str, in_article: bool) -> str:
    """`dropped` for what is never text, `beside` for a part that is no article by its name, else empty.

    `doubtful` is a part whose name only contains a telling word: its links decide.
    """
    if tag in DROPPED:
        return "dropped"
    beside = tag == "form" or tag in BESIDE and tag != "header"
    words: set[str] = {"header"} if tag == "header" else set()
    doubtful = False
    for name, *values in LABEL.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        if name.lower() == "hidden" or name.lower() == "aria-hidden" and value == "true":
            return "dropped"
        for label in value.split():
            parts = re.split(r"[-_:]+", label)
            if parts[0] in ("has", "no", "with", "without"):
                continue
            while len(parts) > 1 and (parts[-1] in LAYOUT_WORDS or not parts[-1].isalpha()):
                parts.pop()
            words.update(parts[-1:], CLEAR_WORDS.intersection(parts))
            doubtful |= not DROPPED_WORDS.isdisjoint(parts)
    if tag in WHOLE and not words & {"comment", "comments", "reply"}:
        return ""
    if beside or words & DROPPED_WORDS or not in_article and words & {"header", "masthead"}:
        return "beside"
    return "doubtful" if doubtful else ""


class _Page:
    """Elements of a page in order; element 0 stands for the body."""

    def __init__(self, source: str):
        self.tags, self.parents, self.ends = ["body"], [-1], [0]
        self.beside: set[int] = set()
        self.doubtful: set[int] = set()
        self.texts: list[tuple[int, str | None]] = []  # element and text; None separates blocks
        stack, dropped, at, articles = [0], 0, 0, 0
        names = ["body"]
        skip: list[str] = []  # open elements of a part that is left out
        while at < len(source):
            found = TOKEN.search(source, at)
            if found is None or found.start() > at:
                if not skip:
                    self.texts.append((stack[-1], source[at:found.start() if found else len(source)]))
                if found is None:
                    break
            at = found.end()
            closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
            if not tag:
                continue
            if skip:
                if closing:
                    if tag in skip:
                        del skip[len(skip) - 1 - skip[::-1].index(tag):]
                    elif tag in names and tag in BLOCKS and tag != "p":
                        skip.clear()  # an element around the part ends, and the part with it
                    else:
                        continue
                    if skip or tag not in names or dropped == tag:
                        continue
                elif tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
                    continue
                else:
                    if tag == "p" and skip[-1] == "p":
                        continue
                    skip.append(tag)
                    if tag in RAW:
                        end = re.compile(rf"</{re.escape(tag)}\b", re.I).search(source, at)
                        at = end.start() if end else len(source)
                    continue
            block = tag in BLOCKS
            if block or tag in ("br", "td", "th"):
                self.texts.append((stack[-1], None if block else " "))
            if closing:
                if tag in names[1:]:
                    k = len(names) - 1 - names[::-1].index(tag)
                    if block or not any(n in BLOCKS for n in names[k + 1:]):
                        for element in stack[k:]:
                            self.ends[element] = len(self.texts)
                        articles -= sum(n in ("article", "main") for n in names[k:])
                        del stack[k:], names[k:]
                continue
            if tag in ("html", "body"):
                continue
            if block and "p" in names:
                k = len(names) - 1 - names[::-1].index("p")
                if not any(n in BLOCKS for n in names[k + 1:]):
                    self._end(stack, names, k)
            for k in range(len(names) - 1, 0, -1):
                if names[k] in HOLDERS:
                    break
                if names[k] in ENDS.get(tag, ()):
                    self._end(stack, names, k)
                    break
            if tag in VOID:
                if tag not in ("br", "hr", "wbr") and not _role(tag, attributes, articles > 0):
                    self._add(tag, stack[-1])
                continue
            role = _role(tag, attributes, articles > 0)
            if role == "dropped":
                skip, dropped = [tag], tag
                if tag in RAW:
                    end = re.compile(rf"</{re.escape(tag)}\b", re.I).search(source, at)
                    at = end.start() if end else len(source)
                continue
            articles += tag in ("article", "main")
            stack.append(self._add(tag, stack[-1]))
            if role:
                (self.beside if role == "beside" else self.doubtful).add(stack[-1])
            names.append(tag)
        for element in stack:
            self.ends[element] = len(self.texts)

    def _add(self, tag: str, parent: int) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.ends.append(len(self.texts))
        return len(self.tags) - 1

    def _end(self, stack: list[int], names: list[str], k: int) -> None:
        for element in stack[k:]:
            self.ends[element] = len(self.texts)
        del stack[k:], names[k:]


def _left_out(page: _Page) -> list[bool]:
    """Whether each element belongs to a part beside the article.

    From the body inwards, at most one such part at a time is taken for a wrapper of the
    article: one with most of the text that is not in links and with an article, main or h1
    element, or with the only article. Where a page has no such elements, a part with nearly
    all of the text is one, too.
    """
    n = len(page.tags)
    if not page.beside:
        return [False] * n
    part, linked, size, outside = [0] * n, [False] * n, [0] * n, [0] * n
    inner: dict[int, list[int]] = {}
    free, marks, articles = [False] * n, [False] * n, [False] * n
    for i in range(1, n):
        up, tag = page.parents[i], page.tags[i]
        linked[i] = linked[up] or tag == "a"
        part[i] = i if i in page.beside else part[up]
        if i in page.beside:
            inner.setdefault(part[up], []).append(i)
        elif tag in LANDMARKS:
            free[part[i]] = marks[i] = True
            articles[i] = tag != "h1"
    for i, text in page.texts:
        if text and not linked[i]:
            size[i] += len(text.strip())
            outside[part[i]] += len(text.strip())
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        size[up] += size[i]
        marks[up] |= marks[i]
        articles[up] |= articles[i]

    def wraps(i: int, around: int) -> bool:
        if 2 * size[i] > size[around] and marks[i]:
            return True
        if free[around]:
            return False
        return articles[i] or page.tags[i] not in BESIDE and size[i] > 10 * outside[around] and 2 * size[i] > size[around]

    around, wrappers = 0, set()
    while found := [i for i in inner.get(around, ()) if wraps(i, around)]:
        around = max(found, key=lambda i: (marks[i], size[i]))
        wrappers.add(around)
    out = [False] * n
    for i in range(1, n):
        out[i] = out[page.parents[i]] or i in page.beside and i not in wrappers
    return out


def main_text(source: str | None) -> str:
    """The article of a page: its blocks in order, each a line with single spaces.

    Empty for null, empty and textless pages. Character references are decoded.
    """
    page = _Page(source or "")
    n = len(page.tags)
    out = _left_out(page)
    texts = [(i, text) for i, text in page.texts if not out[i]]
    chars, tags, link_chars, link_tags, linked = [0] * n, [int(not x) for x in out], [0] * n, [0] * n, [False] * n
    for i in range(1, n):
        linked[i] = linked[page.parents[i]] or page.tags[i] == "a"
        link_tags[i] = int(page.tags[i] == "a" and not out[i])
    for i, text in texts:
        if size := len((text or "").strip()):
            chars[i] += size
            link_chars[i] += size * linked[i]
    for i in range(n - 1, 0, -1):
        for counts in (chars, tags, link_chars, link_tags):
            counts[page.parents[i]] += counts[i]
    if not chars[0]:
        return ""

    def density(i: int) -> float:
        c, t, lc, lt = chars[i], tags[i], link_chars[i], link_tags[i]
        if not c:
            return 0.0
        base = math.log(c / max(1, c - lc) * lc + link_chars[0] / chars[0] * c + math.e)
        return c / t * max(0.0, math.log(max(1.0, c / max(1, lc) * t / max(1, lt)))) / max(base, 1.0)

    densities = [density(i) for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[page.parents[i]] += densities[i]
    best = max(range(n), key=sums.__getitem__)
    threshold, i = densities[best], best
    while i:
        if page.tags[i] in ("article", "main"):
            best = i  # its parts belong together
        i = page.parents[i]
        threshold = min(threshold, densities[i])
    path, i = {best}, best
    while i:
        path.add(i := page.parents[i])

    taken = [False] * n  # the best element, and dense elements beside the way to it
    for i in range(n):
        up = page.parents[i]
        taken[i] = i == best or i > 0 and (taken[up] or page.tags[best] not in ("article", "main") and i not in path and up in path
                                           and densities[i] >= threshold and 2 * link_chars[i] <= chars[i] and chars[i] > 0)
    for i in range(best + 1, n):  # parts that may be none of the article go if they are mostly links
        taken[i] &= (i not in page.doubtful or 2 * link_chars[i] <= chars[i]) and (taken[page.parents[i]] or page.parents[i] in path)
    if best and page.tags[best] not in ("article", "main"):
        for i in range(n):  # a headline right outside belongs to it
            taken[i] = taken[i] or page.tags[i] == "h1" and page.parents[i] in path
    text = "".join("\n" if t is None else html.unescape(t).replace("\n", " ") if taken[i] else "" for i, t in texts)
    return "\n".join(line for block in text.split("\n") if (line := " ".join(block.split())))


def main_text_of(source: Column | str) -> Column:
    """`main_text` of a column of page sources."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(x) for x in batch], dtype=object)
    return extract(source)

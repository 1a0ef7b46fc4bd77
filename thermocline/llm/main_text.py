"""Main text of web pages as the maximum-scoring run of their tokens.

A page is a sequence of words and tags.  Words score positive and tags negative,
each by its setting (in a paragraph, a link, a menu ...), and one linear scan
finds the contiguous run with the highest sum: the article.  The scores are log
ratios learnt from pages whose own mark-up labels the article.  The label only
serves for learning: article and main elements score like any div.  Menus,
notices, forms and the like are left out of the text, and each counts as one tag
of the run, however long it is.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
HIDDEN = "script|style|title|template|noscript|svg|iframe|object|textarea|select|audio|video|canvas"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*+(?<=/)>|<({HIDDEN})(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements that end a block of text; all others stand inside one.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements that surround others, and so give their words a setting.
CONTAINERS = frozenset("""article aside blockquote button dialog div dl fieldset figure footer form header label li main
menu nav ol section table td th tr ul""".split())
ARTICLE = frozenset(["article", "main"])
APART = frozenset("aside button dialog fieldset footer form label menu nav".split())
#: Class, id and role names of what surrounds an article.  As a mere part of a name, as in
#: has-sidebar, they only give the words inside a setting of their own.
APART_NAMES = frozenset("""ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
comment comments complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar
navigation newsletter notice notices notification overlay pagination paywall popup promo promotion recommended
reply replies respond sharing sidebar signup social sponsor sponsored subscribe subscription toolbar topbar widget
widgets""".split())
#: Names of sections of an article as well as of lists of links around it.
LINK_NAMES = frozenset("byline disclaimer discussion related search share tags".split())

WORD, NAMED_WORD, MOST = 1.0, 0.25, 3.0
#: What something left out costs as a whole, the tag of a block, and one within a line.
LEFT_OUT, BLOCK_TAG, INLINE_TAG = -1.0, -0.25, -0.05
PRIOR_TOKENS = 20


class Element(NamedTuple):
    """A container: the number of the one around it, and what its tag says.
    ``apart``: no part of an article; ``links``: neither, if most of its words are
    links; ``named``: a part of its names hints at that."""
    parent: int
    name: str
    apart: bool = False
    links: bool = False
    named: bool = False


class Token(NamedTuple):
    """A tag (no text) or the text up to the next one, with its setting.
    ``inside``: within the page's article; ``apart``: within something that is no
    part of an article, whose first tag has the setting "apart"; ``breaks``: ends
    a block."""
    setting: str
    text: str | None
    size: int
    inside: bool
    apart: bool
    breaks: bool


def _element(parent: int, name: str, attributes: str) -> Element:
    names = {w for value in NAMES.findall(attributes) for w in value.strip("\"'").lower().split()}
    return Element(parent, name, name in APART or bool(names & APART_NAMES), bool(names & LINK_NAMES),
                   any(w in APART_NAMES for whole in names for w in re.split(r"[^a-z]+", whole)))


def _spread(elements: list[Element], own: list[bool]) -> list[bool]:
    """Whether each element or one around it is marked."""
    marks = [False]
    for k in range(1, len(elements)):
        marks.append(own[k] or marks[elements[k].parent])
    return marks


def _held(elements: list[Element], words: list[int], apart: list[bool]) -> list[int]:
    """Number of words in each element, without those that stand apart."""
    held = [0 if a else n for n, a in zip(words, apart)]
    for k in range(len(elements) - 1, 0, -1):
        held[elements[k].parent] += held[k]
    return held


def _marks(elements: list[Element], words: list[int], linked: list[int]) -> tuple[list[bool], list[bool], list[bool]]:
    """Which elements are inside the page's article, apart, and named.

    The page's article is its main element, or an article element with more words
    than all that doesn't stand apart elsewhere; so a teaser or a comment is none.
    Neither it nor what holds it can be apart, whatever their names are."""
    labels = [e.name in ARTICLE for e in elements]
    within = _spread(elements, labels)
    every, links = (_held(elements, n, [False] * len(n)) for n in (words, linked))
    own = [e.apart or (e.name == "header" and not w) or (e.links and 2 * links[k] > every[k])
           for k, (e, w) in enumerate(zip(elements, within))]
    apart = _spread(elements, own)
    free = _held(elements, words, apart)
    outermost = [k for k, e in enumerate(elements) if labels[k] and not within[e.parent]]
    article = max(outermost, key=lambda k: (elements[k].name == "main", not apart[k], every[k]), default=0)
    most = every[article] > free[0] - free[article]
    around, k = set(), article if most or elements[article].name == "main" else 0
    while k:
        around.add(k)
        k = elements[k].parent
    apart = _spread(elements, [o and k not in around for k, o in enumerate(own)])
    free = _held(elements, words, apart)
    # the names of what holds most of the page say nothing about its words
    named = _spread(elements, [e.named and k not in around and 2 * free[k] <= free[0] for k, e in enumerate(elements)])
    return _spread(elements, [most and k == article for k in range(len(elements))]), apart, named


def page_tokens(page: str) -> list[Token]:
    elements, words, linked, stack = [Element(0, "body")], [0], [0], [0]
    found: list[tuple[int, str, str | None, int, bool]] = []
    setting, link, at = "body", False, 0

    def add_text(text: str) -> None:
        size = len(text.split())
        words[stack[-1]] += size
        linked[stack[-1]] += size * link
        found.append((stack[-1], "a" if link else setting, text, size, False))

    for m in TOKEN.finditer(page):
        if m.start() > at:
            add_text(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        name, closing = m[3].lower(), bool(m[2])
        shown, breaks, element = "div" if name in ARTICLE else name, name in BLOCKS, stack[-1]
        if name == "a":
            link = not closing
        elif breaks:
            link, setting = False, "body" if closing else shown
        if name in CONTAINERS:
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if elements[stack[k]].name == name), None)
                if depth is not None:
                    element = stack[depth]
                    del stack[depth:]
            elif not m[4].endswith("/"):
                element = len(elements)
                elements.append(_element(stack[-1], name, m[4]))
                words.append(0)
                linked.append(0)
                stack.append(element)
        found.append((element, shown, None, 1, breaks))
    if at < len(page):
        add_text(page[at:])

    inside, apart, named = _marks(elements, words, linked)
    tokens, opened = [], set()
    for element, setting, text, size, breaks in found:
        if text is not None and named[element]:  # what a name alone leaves out teaches nothing about its tags
            setting = "left out" if apart[element] else "named"
        elif apart[element] and not apart[elements[element].parent] and element not in opened:
            opened.add(element)
            setting = "apart"
        tokens.append(Token(setting, text, size, inside[element], apart[element], breaks))
    return tokens


def token_counts(page: str) -> Counter:
    """(setting, is a word, is in the article) of all tokens of a page that
    labels its article; nothing for other pages."""
    found = Counter()
    for token in page_tokens(page):
        found[token.setting, token.text is not None, token.inside and (not token.apart or token.setting == "apart")] += token.size
    return found if any(inside for _, _, inside in found) else Counter()


def _unlearnt(setting: str, word: bool) -> float:
    if word:
        return NAMED_WORD if setting == "named" else WORD
    return LEFT_OUT if setting == "apart" else BLOCK_TAG if setting in BLOCKS or setting in CONTAINERS else INLINE_TAG


def token_weights(counts: Counter) -> dict[tuple[str, bool], float]:
    """Log ratios of how common a token is in and outside of articles, drawn to
    fixed scores where few were seen.  Tags never score positive."""
    totals = {side: 1 + sum(n for key, n in counts.items() if key[2] == side) for side in (True, False)}
    weights = {}
    for setting, word in {key[:2] for key in counts}:
        n = {side: counts[setting, word, side] for side in (True, False)}
        ratio = math.log((n[True] + 0.5) / totals[True]) - math.log((n[False] + 0.5) / totals[False])
        seen = sum(n.values()) / (sum(n.values()) + PRIOR_TOKENS)
        weight = seen * max(-MOST, min(MOST, ratio)) + (1 - seen) * _unlearnt(setting, word)
        weights[setting, word] = weight if word else min(weight, -0.01)
    return weights


def best_run(amounts: list[float]) -> tuple[int, int]:
    """Where the contiguous run with the highest positive sum begins and ends."""
    best = total = 0.0
    start, span = 0, (0, 0)
    for k, amount in enumerate(amounts):
        total += amount
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, span = total, (start, k + 1)
    return span


def main_text(page: str, weights: dict[tuple[str, bool], float]) -> str:
    def amount(t: Token) -> float:
        if t.apart and t.setting != "apart":
            return 0.0
        key = t.setting, t.text is not None
        return weights.get(key, _unlearnt(*key)) * t.size

    tokens = page_tokens(page)
    span = best_run([amount(t) for t in tokens])
    blocks, block = [], []
    for t in tokens[slice(*span)]:
        if t.text is None:
            if t.breaks:
                blocks.append("".join(block))
                block = []
            elif t.setting in ("br", "td", "th"):
                block.append(" ")
        elif not t.apart:
            block.append(t.text)
    blocks.append("".join(block))
    return "\n".join(text for text in (" ".join(html.unescape(b).split()) for b in blocks) if text)


def fit_weights(pages: DataFrame, sample: int = 1000, html_column: str = "html") -> dict[tuple[str, bool], float]:
    """Learn from at most ``sample`` different pages, chosen by a hash of their
    mark-up.  Without any labelled page, all have fixed scores."""
    def count(batches):
        seen = set()
        for batch in batches:
            rows = []
            for mark, page in zip(*(c.to_pylist() for c in batch.columns)):
                if mark not in seen:
                    seen.add(mark)
                    rows += [(mark, *key, n) for key, n in token_counts(page).items()]
            if rows:
                types = (pa.int64(), pa.string(), pa.bool_(), pa.bool_(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["mark", "setting", "word", "inside", "n"])

    # hashes are gathered, pages stay where they are
    marked = pages.where(F.col(html_column).isNotNull()).select(F.xxhash64(html_column).alias("mark"), html_column)
    chosen = marked.select("mark").distinct().orderBy("mark").limit(sample)
    counts = (marked.join(F.broadcast(chosen), "mark").mapInArrow(count, "mark long, setting string, word boolean, inside boolean, n long")
              .distinct().groupBy("setting", "word", "inside").agg(F.sum("n")))
    return token_weights(Counter({(setting, word, inside): n for setting, word, inside, n in counts.collect()}))


def page_text(page: Column, weights: dict[tuple[str, bool], float]) -> Column:
    """Main text of each page: blocks in page order, one per line, character
    references decoded and white space reduced to single blanks.  Empty for null
    and empty pages and for pages without text."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p or "", weights) for p in pages.to_pylist()], pa.string()),
                       "string")(page)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the column html replaced by ``text``."""
    weights = fit_weights(pages, html_column=html_column)
    return pages.withColumn("text", page_text(F.col(html_column), weights)).drop(html_column)

"""Main text of web pages by maximum-scoring subsequence.

A page is a row of words and tags. Words in ordinary sections score positive,
tags negative, and the contiguous stretch with the largest sum is the content.
The weights come from labelled pages: those whose markup names its article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tag that is never closed ends at the next one, so broken markup is read only once.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*"|=\s*+'[^']*'|[^<>])*+"""
_PIECES = re.compile(
    r"<!--.*?(?:-->|$)"
    rf"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9]*+)({_ATTRIBUTES})>"
    r"|<[!?][^>]*+(?:>|$)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that stand within a line of text and don't end a word.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that hold sections of a page.
SECTIONS = frozenset("html body div section article main nav header footer aside form ul ol table figure dialog menu head details".split())
#: Elements that name the content, and elements that are never part of it.
CONTENT = frozenset(("article", "main"))
AROUND = frozenset(("nav", "aside", "footer", "form", "dialog", "menu", "head"))
#: Words in a section's class, id or role that tell what it is for.
ROLES = {
    "ad": "ad ads advert adverts advertisement advertising banner promo promoted promotion sponsor sponsored".split(),
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toolbar pagination pager".split(),
    "comment": "comment comments respond reply replies discussion disqus".split(),
    "side": "sidebar side aside widget widgets related recommended share sharing social".split(),
    "notice": "notice cookie cookies consent gdpr popup modal alert newsletter subscribe subscription signup login".split(),
    "edge": "header masthead footer copyright contentinfo complementary search".split(),
}
_ROLE = {word: role for role, found in ROLES.items() for word in found}
#: Words that may stand beside these in a name; with any other word, it names what the text is about.
LAYOUT = frozenset("area bar block body bottom box button buttons container content form group inner item items left link links list main module panel post posts right row section slot top unit wrap wrapper".split())
#: Sections of an article that aren't part of its text.
WITHIN = "within"
_LIMIT = 8.0


def section_kind(name: str, attributes: str, inside: str) -> str:
    """What the words of a section are: its element, its role, or as around it."""
    own = _own_kind(name, attributes, inside)
    return WITHIN if inside == WITHIN or inside in CONTENT and own not in CONTENT else own


def _own_kind(name: str, attributes: str, inside: str) -> str:
    if name in CONTENT:
        return name
    if name in AROUND:
        return name
    for m in _NAMES.finditer(attributes):
        for label in (m[1] or m[2] or m[3] or "").lower().split():
            words = [w for w in re.split(r"[^a-z]+", label) if w]
            role = next((_ROLE[w] for w in words if w in _ROLE), None)
            if role and all(w in _ROLE or w in LAYOUT for w in words):
                # The heading of an article is part of it.
                return inside if role == "edge" and inside in CONTENT else role
    if name == "header" and inside not in CONTENT:
        return name
    return inside


def page_pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """Text runs and tags in order: (text, "", kind of section) or ("", tag, kind)."""
    open_sections: list[tuple[str, str]] = []
    unclosed: Counter[str] = Counter()
    kind = "page"
    at = 0
    for m in _PIECES.finditer(page):
        if m.start() > at:
            yield page[at : m.start()], "", kind
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            if m[1]:
                yield "", m[1].lower(), kind
            continue
        if name in SECTIONS:
            if not m[2]:
                open_sections.append((name, kind))
                unclosed[name] += 1
                kind = section_kind(name, m[4], kind)
            elif unclosed[name]:
                last = None
                while last != name:
                    last, kind = open_sections.pop()
                    unclosed[last] -= 1
        yield "", m[2] + name, kind
    if at < len(page):
        yield page[at:], "", kind


class ContentWeights:
    """Scores of words by their section and of tags by their name.

    ``counts`` tells how often each was seen inside and outside of the content
    of labelled pages. Sections that no labelled page has keep their usual
    meaning: negative if named for something beside the content.

    Labelled pages can't tell what loose text, outside of any named section, is
    on a page that names no content: there it may be all the content. On such
    pages it counts as content, and the sections that divide it cost nothing.
    """

    def __init__(self, counts: dict[tuple[str, bool], int]):
        self.counts = counts
        beside = AROUND | {"header"} | set(ROLES)
        self.words = {k: self._odds("word " + k, 2.0) for k in CONTENT | {"page"}}
        # Text beside the content is left out wherever it stands, so it needs to
        # end the stretch only if there is much of it.
        for k in beside:
            self.words[k] = -0.25
        self.words[WITHIN] = 0.0
        for k in CONTENT:
            self.words[k] = max(self.words[k], 0.5)
        self.unnamed = self.words | {"page": 2.0}

    def _odds(self, what: str, prior: float) -> float:
        inside, outside = (self.counts.get((what, x), 0) for x in (True, False))
        odds = math.log((inside + math.exp(prior / 2)) / (outside + math.exp(-prior / 2)))
        return max(-_LIMIT, min(_LIMIT, odds))

    def tag(self, name: str) -> float:
        inside, outside = (self.counts.get(("tag " + name, x), 0) for x in (True, False))
        return -min(_LIMIT, math.log1p(outside / (inside + 1)))


def fit_content_weights(pages: DataFrame, sample: int = 2000) -> ContentWeights:
    """Count words and tags inside and outside of the articles that pages name.

    About ``sample`` pages are read, chosen by a hash of the page; those without
    an ``article`` or ``main`` element teach nothing.
    """
    labelled = pages.where(F.lower("html").rlike("<(article|main)\\b")).select("html")
    share = sample / max(labelled.count(), 1)
    picked = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column(0):
                for text, tag, kind in page_pieces(page.as_py()):
                    if tag:
                        found["tag " + tag, kind in CONTENT and tag not in CONTENT] += 1
                    else:
                        found["word " + kind, kind in CONTENT] += len(text.split())
        # Odd pages may invent element names; those are left to the default.
        rows = [(k, inside, n) for (k, inside), n in found.items() if n and (k[:5] == "word " or k[4:].lstrip("/") in SECTIONS | INLINE | {"p", "br", "li", "h1", "h2", "h3", "h4", "h5", "h6", "td", "tr", "th", "img", "blockquote", "pre", "hr"})]
        names, inside, n = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.record_batch([pa.array(names, pa.string()), pa.array(inside, pa.bool_()), pa.array(n, pa.int64())], ["what", "inside", "n"])

    rows = picked.mapInArrow(count, "what string, inside boolean, n long").groupBy("what", "inside").agg(F.sum("n").alias("n")).collect()
    return ContentWeights({(r["what"], r["inside"]): r["n"] for r in rows})


def main_text(page: str | None, weights: ContentWeights) -> str:
    """The content of one page: white space made single, blocks joined by a space."""
    pieces = list(page_pieces(page or ""))
    named = any(kind in CONTENT and not text.isspace() for text, tag, kind in pieces if not tag)
    words = weights.words if named else weights.unnamed
    best = total = 0.0
    begin = end = start = 0
    for k, (text, tag, kind) in enumerate(pieces):
        if not tag:
            total += words[kind] * len(text.split())
        elif kind == WITHIN:
            continue
        elif named or kind != "page" or tag.lstrip("/") not in SECTIONS:
            total += weights.tag(tag)
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, begin, end = total, start, k + 1
    out = []
    for text, tag, kind in pieces[begin:end]:
        if not tag:
            if words[kind] > 0:
                out.append(text)
        elif tag.lstrip("/") not in INLINE:
            out.append(" ")
    return " ".join(html.unescape("".join(out)).split())


def extract_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null or empty page, or one without content, has empty text. Pages of any
    length are read whole, in time that grows with their length. Of stretches
    with equal scores, the first is taken. Other columns of ``pages`` are
    dropped; repeated rows stay.
    """
    rows = pages.select("page_id", "url", "html")
    schema = rows.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(x.as_py(), weights) for x in part.column(2)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], schema.names)

    return rows.mapInArrow(extract, schema)

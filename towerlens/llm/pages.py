"""Main text of web pages.

Method: maximum-scoring subsequence (Pasternack and Roth, 2009). A page is a list
of tags and words; words score by the elements they stand in, tags negative, and
one linear scan finds the contiguous region with the highest total. Boilerplate
elements are taken out before, so one inside the article doesn't split it. The weights
are log-odds of standing inside the content, learned from pages whose markup
labels it with an ``article`` element. Standard elements for menus, forms and the
like, and class names that say so, are never content.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.llm.rows import map_rows

# Pages that the weights are learned from at most, picked by a hash of their id.
TRAINING_PAGES = 2000

# Elements that never hold the main text, and whole names in class, id or role that say the same.
BOILERPLATE_TAGS = {
    "aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
    "select", "style", "svg", "template", "textarea", "title",
}
_NAMES_OF_BOILERPLATE = (
    "ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|menu|nav|"
    "navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor(?:ed)?|subscribe|widget"
)
BOILERPLATE_NAMES = re.compile(rf"(?<!\S)({_NAMES_OF_BOILERPLATE})(?!\S)")
# The same as a part of a compound name such as "ad-slot"; names such as "has-sidebar" describe what is inside.
COMPOUND_NAMES = re.compile(rf"(?<!\S)(?!(?:\S*[-_])?(?:has|is|no|with)[-_])(?:[^\s_-]+[-_]+)*({_NAMES_OF_BOILERPLATE})(?![^\s_-])")
# Parts of a name that mark the head of a page, where there is no article to have one of its own.
HEAD_NAMES = re.compile(r"(?<![^\s_-])(header|masthead)(?![^\s_-])")
# Boilerplate whose articles are comments or teasers; elsewhere an article inside is the main text.
OTHER_ARTICLES = re.compile(r"(?<!\S)(?!(?:\S*[-_])?(?:has|is|no|with)[-_])(?:[^\s_-]+[-_]+)*(aside|comments?|footer|nav|related|sidebar|template)(?![^\s_-])")

# An element that holds one of these wraps the main text, whatever a part of its name says.
CONTENT_TAGS = {"article", "main", "h1"}

# Elements whose names describe the whole page, not their own role.
PAGE_TAGS = {"html", "body", "main", "article"}

# Their ids are anchors made from the text, and say nothing about their role.
ANCHORED_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}

INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>",
    re.DOTALL | re.IGNORECASE,
)
_ENDLESS = re.compile(r"<!--")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

_LIMIT = 5.0
_TAG_SCORE = -0.1


def _nodes(html: str) -> Iterator[tuple[str, str, str]]:
    """The page in order: ``(text, "", "")`` for text, ``("", tag, names)`` and ``("", "/tag", "")`` for tags."""
    done = 0
    # What begins after the last > is no tag; a comment or script that never ends is left to the end.
    ends = html.rfind(">") + 1
    for mark in _MARKUP.finditer(html, 0, ends if _ENDLESS.search(html, ends) is None else len(html)):
        if mark.start() > done:
            yield html[done : mark.start()], "", ""
        done = mark.end()
        if tag := mark[3]:
            tag = tag.lower()
            found = _NAMES.findall(mark[4]) if mark[4] else ()
            names = " ".join("".join(value) for kind, *value in found if kind.lower() != "id" or tag not in ANCHORED_TAGS)
            yield "", mark[2] + tag, names.lower()
    if done < len(html):
        yield html[done:], "", ""


class _OpenElements:
    """Elements open at a point of the page, each with a value derived from its parent's."""

    def __init__(self, value):
        self.stack = [("", value)]
        self.count: Counter = Counter()

    @property
    def value(self):
        return self.stack[-1][1]

    def close(self, tag: str) -> None:
        if self.count[tag]:
            while True:
                name, _ = self.stack.pop()
                self.count[name] -= 1
                if name == tag:
                    break

    def open(self, tag: str, value) -> None:
        self.stack.append((tag, value))
        self.count[tag] += 1


def _is_boilerplate(tag: str, names: str, wraps: bool, in_article: bool) -> bool:
    """Whether an element never belongs to the content; ``wraps`` tells that it holds a ``CONTENT_TAGS`` element."""
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in PAGE_TAGS or not names:
        return False
    if BOILERPLATE_NAMES.search(names):
        return True
    if wraps or tag in ANCHORED_TAGS:
        return False
    return bool(COMPOUND_NAMES.search(names)) or (not in_article and bool(HEAD_NAMES.search(names)))


def _wrappers(nodes: list[tuple[str, str, str]]) -> dict[int, bool]:
    """Places of the tags whose elements hold one of ``CONTENT_TAGS``, and whether one of them is no ``article``."""
    elements, found = _OpenElements(-1), {}
    for place, (_, tag, _) in enumerate(nodes):
        if tag[:1] == "/":
            elements.close(tag[1:])
        elif tag and tag not in VOID_TAGS:
            if tag == "p":
                elements.close("p")
            if tag in CONTENT_TAGS:
                sure = tag != "article"
                for _, around in reversed(elements.stack):
                    if found.get(around) in (True, sure):
                        break
                    found[around] = sure
            elements.open(tag, place)
    return found


def learn_weights(pages: DataFrame, html: str = "html", key: str = "page_id", sample: int = TRAINING_PAGES) -> dict[str, float]:
    """Log-odds that a word inside an element belongs to the content, per element name and class.

    Learned from at most ``sample`` pages that label their content with
    ``article``. Words inside it speak for all elements around them, words
    elsewhere against the outermost one that holds no article.
    """

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        total: Counter = Counter()
        for (page,) in rows:
            elements = _OpenElements(())  # names of the open elements, each with whether it holds an article
            texts = []
            for text, tag, names in _nodes(page):
                if text:
                    texts.append((elements.value, len(text.split()), bool(elements.count["article"])))
                elif tag[0] == "/":
                    elements.close(tag[1:])
                elif tag not in VOID_TAGS:
                    if tag == "p":
                        elements.close("p")
                    if tag == "article":
                        for element in elements.value:
                            element[1] = True
                    passed = tag in INLINE_TAGS or tag in PAGE_TAGS
                    elements.open(tag, elements.value + ([f"{tag} {names}".strip(), False],) * (not passed))
            for around, words, inside in texts:
                apart = [name for name, holds in around if inside or not holds]
                for name in set(apart) if inside else apart[:1]:
                    total[name, inside] += words
        yield from ((name, inside, words) for (name, inside), words in total.items())

    labelled = pages.where(F.lower(html).contains("<article"))
    # Only ids are sorted; the pages that they name are read again.
    chosen = labelled.where(F.col(key).isNotNull()).select(key).distinct().orderBy(F.xxhash64(key), key).limit(sample)
    picked = pages.join(F.broadcast(chosen), key, "left_semi").select(F.coalesce(html, F.lit("")))
    counts: dict[str, list[int]] = {}
    for row in map_rows(picked, count, "name string, inside boolean, words long").collect():
        counts.setdefault(row["name"], [1, 1])[row["inside"]] += row["words"]
    return {k: max(-_LIMIT, min(_LIMIT, math.log(inside / outside))) for k, (outside, inside) in counts.items()}


def main_text(html: str, weights: dict[str, float]) -> str:
    """Text of the best region: blocks in page order, one per line, white space collapsed."""
    # Worth of a word, whether it stands in boilerplate, and whether in a place for other articles.
    elements = _OpenElements((_LIMIT, False, False))
    best, best_range = 0.0, (0, 0)
    total, start = 0.0, 0
    nodes: list[tuple[str, bool]] = []  # text to keep, and whether a block ends here
    page = list(_nodes(html))
    wrappers = _wrappers(page)
    for place, (text, tag, names) in enumerate(page):
        worth, dropped, other = elements.value
        if text:
            if dropped:
                continue
            score = worth * len(text.split())
            nodes.append((unescape(text) if worth > 0 else "", False))
        else:
            score = 0.0 if dropped else _TAG_SCORE
            name = tag.lstrip("/")
            nodes.append((" " if name == "br" else "", name not in INLINE_TAGS and name != "br"))
            if tag[0] == "/":
                elements.close(name)
            elif tag not in VOID_TAGS:
                if tag == "p":
                    elements.close("p")
                worth, dropped, other = elements.value
                # Articles in a list of comments or teasers don't make it a wrapper.
                wraps = place in wrappers and (wrappers[place] or not OTHER_ARTICLES.search(names))
                if tag in ("article", "main") and not other:
                    worth, dropped = _LIMIT, False
                elif not (tag in INLINE_TAGS or tag in PAGE_TAGS or elements.count["article"]):
                    worth = min(worth, weights.get(f"{tag} {names}".strip(), weights.get(tag, _LIMIT)))
                if _is_boilerplate(tag, names, wraps, elements.count["article"] > 0):
                    dropped, other = True, other or bool(OTHER_ARTICLES.search(f"{tag} {names}"))
                elements.open(tag, (worth, dropped, other))
                score *= not dropped
        if total <= 0:
            total, start = 0.0, len(nodes) - 1
        total += score
        if total > best:
            best, best_range = total, (start, len(nodes))
    blocks, parts = [], []
    for text, ends in [*nodes[slice(*best_range)], ("", True)]:
        parts.append(text)
        if ends:
            if line := " ".join("".join(parts).split()):
                blocks.append(line)
            parts = []
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` per page; a null or empty page has an empty text."""
    weights = learn_weights(pages)

    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            text = main_text(html, weights)
            yield page_id, url, text, len(text)

    columns = F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    return map_rows(pages.select(*columns), extract, "page_id long, url string, text string, n_chars long")

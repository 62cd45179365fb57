"""Main text of web pages by tag-path ratios.

Every text block has a path: the block elements from the root down to it. Articles put long,
punctuated blocks under few paths; menus, adverts and footers put short ones under others. So
each path is scored by the mean length and punctuation of its blocks. Names such as ``article``
raise a score and classes such as ``sidebar`` lower it, but neither decides alone. The innermost
part of the page with most of the score is the article: all paths in it are smoothed with its
score, so short quotes, lists and tables stay with the paragraphs around them. Outside it, only
headings right above the article stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no article text, whatever their class.
APART = frozenset("""aside button datalist dialog footer form head iframe menu nav noscript object search
    select svg template""".split())
# Words in a class, id or role that often mark such an element, but also the layout around it.
APART_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    commentlist complementary contentinfo cookie cookies consent discussion disqus footer form gdpr menu
    modal nav navbar navigation newsletter notice notices popup promo promoted promotion related replies
    reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
LANDMARKS = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that end when the next one of these starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "tr": {"tr"}, "p": BLOCKS - {"html", "body", "caption", "tbody", "td", "tfoot", "th", "thead", "tr"}}
# Elements that divide a page; each is a path of its own. Others of one name beside each other share one.
PARTS = frozenset(("article", "body", "center", "div", "main", "section", "td"))
OWN_PATH = PARTS | {"html", "table", "tbody", "tr"}
LANDMARK_WEIGHT = 5.0
MARKED_WEIGHT = 0.1
# Share of the page's score that the article's part has.
MOST = 0.8
# A marked element with several blocks and this share of the article's score is part of the article.
MAIN_RUN = 0.5
SMOOTHING = 0.5
THRESHOLD = 0.5

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|([^<]+|<)""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")


def _marked(name: str, attributes: str) -> bool:
    if name in ("html", "body") or not attributes:
        return False
    marks = " ".join(_NAMED.findall(attributes)).lower()
    return not APART_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", marks))


@dataclass
class Paths:
    """The paths of a page: parent, last element, whether in an article, whether marked by name."""
    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[str] = field(default_factory=lambda: [""])
    inside: list[bool] = field(default_factory=lambda: [False])
    marked: list[bool] = field(default_factory=lambda: [False])

    def add(self, parent: int, name: str, marked: bool) -> int:
        self.parents.append(parent)
        self.names.append(name)
        self.inside.append(self.inside[parent] or name in LANDMARKS)
        self.marked.append(marked)
        return len(self.parents) - 1


def blocks(html: str) -> tuple[list[tuple[int, str]], Paths]:
    """Text blocks as ``(path, text)`` in page order, and the paths."""
    shared: dict[tuple[int, str], int] = {}
    paths = Paths()
    # Open elements: name, path, whether they are set apart.
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    found, text, owner = [], [], 0

    def end_block() -> None:
        if text and (clean := " ".join("".join(text).split())):
            found.append((owner, clean))
        text.clear()

    for match in _TOKEN.finditer(html):
        closing, name, attributes, plain = match.group(2, 3, 4, 5)
        if plain is not None:
            if not stack[-1][2]:
                owner = owner if text else stack[-1][1]
                text.append(unescape(plain))
            continue
        if name is None:
            continue
        name = name.lower()
        if name in VOID:
            if name == "hr":
                end_block()
            elif name == "br" and not stack[-1][2]:
                text.append(" ")
            continue
        if closing:
            depth = len(stack) - 1
            while depth and stack[depth][0] != name:
                depth -= 1
            if depth:
                if any(x[0] in BLOCKS for x in stack[depth:]):
                    end_block()
                del stack[depth:]
            continue
        if name in BLOCKS:
            end_block()
            # The nearest open block may end here; inline elements left open in it end too.
            depth = len(stack) - 1
            while depth and stack[depth][0] not in BLOCKS and stack[depth][0] not in APART:
                depth -= 1
            if name in ENDED_BY.get(stack[depth][0], ()):
                del stack[depth:]
        _, path, apart = stack[-1]
        if not apart:
            marked = _marked(name, attributes)
            # A marked piece of a line is no article text; elsewhere it can hold whole blocks.
            piece = name not in BLOCKS and (bool(text) or paths.names[path] not in OWN_PATH | {""})
            apart = name in APART or name == "header" and not paths.inside[path] or marked and piece
            if apart:
                end_block() if name in BLOCKS else None
            elif name in OWN_PATH or marked:
                end_block()
                path = paths.add(path, name, marked)
            elif name in BLOCKS:
                if (path, name) not in shared:
                    shared[path, name] = paths.add(path, name, False)
                path = shared[path, name]
        stack.append((name, path, apart))
    end_block()
    return found, paths


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if the page has none."""
    found, paths = blocks(html or "")
    if not found:
        return ""
    parents, names, every = paths.parents, paths.names, range(1, len(paths.parents))
    length, marks, count = ([0.0] * len(parents) for _ in range(3))
    for path, text in found:
        length[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        count[path] += 1
    # Mean length and punctuation of a path's blocks.
    own = [n / c * (1 + m / c) if c else 0.0 for n, m, c in zip(length, marks, count)]
    weight = [1.0] * len(parents)
    for path in every:
        weight[path] = max(weight[parents[path]] * (MARKED_WEIGHT if paths.marked[path] else 1.0), 1e-9)
    plain = [score * n * (LANDMARK_WEIGHT if x else 1.0) for score, n, x in zip(own, length, paths.inside)]
    mass = [m * w for m, w in zip(plain, weight)]
    for path in reversed(every):
        plain[parents[path]] += plain[path]
        count[parents[path]] += count[path]
        mass[parents[path]] += mass[path]

    # Go down to the innermost part that has most of the score.
    heaviest = [0] * len(parents)
    for path in every:
        parent = parents[path]
        if (names[path] in OWN_PATH or paths.marked[path]) and mass[path] > (mass[heaviest[parent]] if heaviest[parent] else 0):
            heaviest[parent] = path
    article = at = 0
    while (below := heaviest[at]) and mass[below] >= MOST * mass[0]:
        at = below
        article = at if names[at] in PARTS else article
    # The title and the like often stand beside that part, inside the same landmark.
    around, above = {article}, article
    while above > 0:
        above = parents[above]
        around.add(above)
    landmark = article
    while landmark > 0 and names[landmark] not in LANDMARKS:
        landmark = parents[landmark]
    article = landmark if landmark > 0 else article

    within, hidden = [False] * len(parents), [False] * len(parents)
    within[article] = True
    for path in every:
        within[path] = within[path] or within[parents[path]]
        main = path in around or count[path] > 1 and plain[path] >= MAIN_RUN * plain[article]
        hidden[path] = hidden[parents[path]] or paths.marked[path] and not main
    best = max(score for score, x, h in zip(own, within, hidden) if x and not h)
    # Outside the article only its headings count: a long advert or comment there scores like prose.
    fused = [max(score, SMOOTHING * best) if not h and (x or name in HEADINGS and parent in around) else -1.0
             for score, x, h, name, parent in zip(own, within, hidden, names, parents)]
    return "\n\n".join(text for path, text in found if fused[path] >= THRESHOLD * best)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``: the main text of each page, an empty string for a null or empty page.

    A column ``text`` that is there already is replaced.
    """
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return pages.withColumn("text", texts(F.col(html)))

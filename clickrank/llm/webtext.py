"""Main text of web pages by tag-path ratios.

Every block of text hangs on a path of tags from the root. Text length and punctuation are
summed for each path; content paths carry long, punctuated text, while menus and notices carry
short text in many tags, much of it links. The ratios are smoothed over neighbouring blocks of a section and fused
with what the elements on the path are named for. The well-rated blocks then show which part of the page is kept.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose content is never text of the page.
HIDDEN = ("script", "style", "noscript", "template", "iframe", "object", "svg", "math", "canvas", "textarea", "select", "title")
#: Elements beside the main text, unless they wrap it.
ASIDE = frozenset(("head", "nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "label"))
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that a new block of text ends, though their end tag is missing.
OPEN_ENDED = frozenset(("p", "li", "dt", "dd", "option", "tr", "td", "th"))
SECTIONS = frozenset(("html", "body", "main", "article", "section", "div", "td", "center"))
#: Words in class, id and role that mark what isn't main text.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu modal nav "
    "navbar navigation newsletter notice notices popup promo promoted related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Share of the best rating from which a block counts as well rated.
THRESHOLD = 0.3
#: Share of the best path's summed rating from which a path counts as main text.
PATH_THRESHOLD = 0.5
#: Factors of the rating inside elements beside the main text, and inside a main or article element.
BESIDE, NAMED = 0.1, 3.0

#: Deeper elements count as children of this depth, as in browsers.
MAX_DEPTH = 200

# As in browsers, a comment, tag or quoted value that never ends reaches to the end of the page.
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+"""
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<({'|'.join(HIDDEN)})\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")


def _blocks(html: str) -> list[tuple[tuple, str, float]]:
    """Each block of text with its path: (number, tag, whether it is marked as no main text) from the root.

    The last entry is the share of the text that isn't a link.
    """
    stack: list[tuple[int, str, bool]] = []
    out: list[tuple[tuple, str, float]] = []
    parts: list[str] = []
    linked: list[str] = []
    in_link = False
    made = 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append((tuple(stack), text, 1 - min(len("".join(linked).strip()) / len(text), 1)))
        parts.clear()
        linked.clear()

    at = 0
    for tag in _TAG.finditer(html):
        parts.append(html[at : tag.start()])
        if in_link:
            linked.append(parts[-1])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        if not name or name in INLINE:
            continue
        flush()
        if tag[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][1] == name:
                    del stack[i:]
                    break
        elif name not in VOID and not tag[4].endswith("/"):
            if stack and stack[-1][1] in OPEN_ENDED and (stack[-1][1] == "p" or name == stack[-1][1]):
                stack.pop()
            del stack[MAX_DEPTH - 1 :]
            made += 1
            words = {w for value in _NAMED.findall(tag[4]) for w in _WORD.findall(value.lower())}
            stack.append((made, name, name in ASIDE or (not words.isdisjoint(MARKS) and name not in ("html", "body"))))
    parts.append(html[at:])
    flush()
    return out


def _wrappers(blocks: list[tuple[tuple, str, float]]) -> set[int]:
    """Numbers of the elements around the page's largest main or article, or else around most of its text."""
    sizes: Counter = Counter()
    around: dict[int, tuple] = {}
    for path, text, _ in blocks:
        for depth, (number, tag, _) in enumerate(path):
            sizes[number] += len(text)
            if tag in ("main", "article"):
                around[number] = path[: depth + 1]
    if around:
        return {number for number, _, _ in around[max(around, key=lambda n: sizes[n])]}
    total = sum(len(text) for _, text, _ in blocks)
    return {number for number, size in sizes.items() if 2 * size > total}


def _ratings(
    blocks: list[tuple[tuple, str, float]], sections: list[tuple], beside: np.ndarray, named: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How much each block looks like main text, and the sum over all blocks on its path."""
    totals: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(4))
    paths = [(tuple(tag for _, tag, _ in path), aside, plain < 0.5) for (path, _, plain), aside in zip(blocks, beside)]
    for path, (_, text, plain) in zip(paths, blocks):
        totals[path] += (len(text), len(_PUNCTUATION.findall(text)), len(text) * plain, 1)
    length, marks, plain, count = np.array([totals[path] for path in paths]).T
    ratio = length / count * (1 + marks / count) * (0.05 + plain / length)
    together = np.array([a == b for a, b in zip(sections, sections[1:])], float)
    before, after = np.append(0, together), np.append(together, 0)
    smooth = (2 * ratio + before * np.roll(ratio, 1) + after * np.roll(ratio, -1)) / (2 + before + after)
    rating = smooth * np.where(beside, BESIDE, 1) * np.where(named, NAMED, 1)
    sums: Counter = Counter()
    for path, value in zip(paths, rating):
        sums[path] += value
    return rating, np.array([sums[path] for path in paths])


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in order, joined by one space; empty if there is none.

    White space inside a block counts as one space and character references are decoded. If the
    best-rated block lies in a main or article element, these elements are kept, else the
    smallest section around the paths rated best. Either is kept whole, but for badly rated blocks in elements
    beside the main text, such as comments.
    """
    blocks = _blocks(html or "")
    if not blocks:
        return ""
    wrappers = _wrappers(blocks)
    beside = np.array([any(aside and number not in wrappers for number, _, aside in path) for path, _, _ in blocks])
    named = np.array([any(tag in ("main", "article") for _, tag, _ in path) for path, _, _ in blocks])
    inner = [max((i for i, (_, tag, _) in enumerate(path) if tag in SECTIONS), default=-1) for path, _, _ in blocks]
    sections = [path[: i + 1] for (path, _, _), i in zip(blocks, inner)]
    rating, of_path = _ratings(blocks, sections, beside, named)
    good = rating >= THRESHOLD * rating.max()
    if named[rating.argmax()]:
        kept = named
    else:
        content = commonprefix([section for section, most in zip(sections, of_path >= PATH_THRESHOLD * of_path.max()) if most])
        kept = np.array([path[: len(content)] == content for path, _, _ in blocks])
    return " ".join(text for (_, text, _), keep in zip(blocks, kept & (good | ~beside)) if keep)


@F.arrow_udf(StringType())
def extract_main_text(html: pa.Array) -> pa.Array:
    """Column form of ``main_text``; null pages give an empty text."""
    return pa.array([main_text(page.as_py()) for page in html], pa.string())

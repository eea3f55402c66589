"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks at its block-level tags.  A logistic classifier, trained
here, says how likely each block is part of the article; its log-odds become the
capacities that tie the block to one of two terminals, *content* and
*boilerplate*.  Neighbouring blocks, and blocks under the same parent element, are
tied to each other.  The cheapest cut between the terminals labels all blocks
together: an odd short paragraph inside an article stays, an advert's long sentence
does not.

The classifier learns from pages that mark their article, on a bounded sample.  It
sees each page again with the marks hidden, so that it can judge plain pages, and
again with all blocks marked as lying around an article, which makes the same prose
a comment or a notice.

A null or empty page, or one without content, has an empty text.
"""

from __future__ import annotations

import html
import re
from collections import deque

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import bounded_sample, map_texts

#: Pages to learn from at most.
SAMPLE = 1_500
#: Capacity between neighbouring blocks, in log-odds: under one parent, and across parents.
NEAR, FAR = 1.0, 0.3

# A quote opens a value only after an equals sign.  A tag that never ends runs to the end of the page, so each part of a page is read once.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)(>|\Z)""", re.S
)
# Elements whose text is never shown as text, or belongs to a form.
SKIPPED = {"noscript", "template", "svg", "iframe", "object", "form", "select", "button"}
# The same, and what looks like a tag in here is none.  A title left open ends with the head.
RAW = {tag: re.compile(rf"</(?:{ends})(?=[\s/>])", re.I) for tag, ends in {"script": "script", "style": "style", "textarea": "textarea", "title": "title|head"}.items()}
# One of these cannot lie in another: where the next one begins, the open one was never closed.
ALONE = {"form", "select", "button"}
# Elements that do not end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An open element of these ends where the next one begins.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "header", "menu", "dialog"}
CONTENT_TAGS = {"article", "main"}
# Words in class, id and role that name the parts of a page around its article.
BOILERPLATE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|discussion|disqus|footer|gdpr|header|login|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|notification|pagination|popup|promo\w*|related|replies|reply|respond|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|widget)(?![a-z])"
)
CONTENT = re.compile(r"(?<![a-z])(?:article|content|entry|main|post|story)(?![a-z])")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def _mark(tag: str, attributes: str, inside: int) -> int:
    """1 under an article, -1 under a part around it, 0 unknown; the innermost mark counts."""
    names = " ".join(NAMED.findall(attributes)).lower() if attributes else ""
    if names and BOILERPLATE.search(names) and tag not in ("body", "html"):
        return -1
    if tag in CONTENT_TAGS:
        return 1 if inside >= 0 else -1
    if tag in BOILERPLATE_TAGS:
        return 1 if tag == "header" and inside == 1 else -1  # an article's own header has its title
    return 1 if names and not inside and CONTENT.search(names) else inside


def blocks(page: str) -> list[tuple[str, int, int, str, float]]:
    """``(text, mark, parent element, tag, share of link text)`` of each block, in page order.

    The blocks of a skipped element go when its own end tag comes.  One that is
    never closed ends with its parent and hides only the text directly in it.
    """
    found: list[tuple[str, int, int, str, float]] = []
    stack = [("", 0, 0, 0, False)]  # tag, mark, element number, blocks before it, whether it began in a link
    text: list[str] = []
    number, at, linked, in_link = 0, 0, 0, False
    endless: set[str] = set()  # raw elements without an end tag in the rest of the page

    def close() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            tag, mark = stack[-1][:2]
            parent = stack[-2][2] if len(stack) > 1 else 0
            found.append((words, mark, parent, tag, min(1.0, linked / len(words))))
        text.clear()
        linked = 0

    position = 0
    while match := TAG.search(page, position):
        part = page[at : match.start()]
        position = at = match.end()
        if part:
            text.append(part)
            linked += len(part) * in_link
        if match[2] is None or not match[4]:
            continue
        closing, tag, attributes = match[1], match[2].lower(), match[3]
        if tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag == "br":
                text.append(" ")
            continue
        close()
        if tag == "head":  # its end tag may be left out, and text outside its elements belongs to the body
            continue
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = None if tag in endless else RAW[tag].search(page, position)
                if end:
                    position = at = end.start()
                else:  # a script runs to the end of the page, a text field or title to the next tag
                    endless.add(tag)
                    following = page.find("<", position) if tag in ("textarea", "title") else -1
                    position = at = following if following >= 0 else len(page)
        elif closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    if tag in SKIPPED:
                        del found[stack[depth][3] :]
                        in_link = stack[depth][4]
                    del stack[depth:]
                    break
        elif tag not in VOID and not (tag in SKIPPED and attributes.endswith("/")):
            if (tag in SELF_CLOSING and stack[-1][0] == tag) or (tag == "form" and stack[-1][0] == "p"):
                stack.pop()
            if tag in ALONE:
                stack = [("", *element[1:]) if element[0] == tag else element for element in stack]
            number += 1
            stack.append((tag, _mark(tag, attributes, stack[-1][1]), number, len(found), in_link))
    text.append(page[at:])
    close()
    return [block for block in found if block[3] not in SKIPPED and block[3] != "option"]


def features(found: list[tuple[str, int, int, str, float]], marked: bool = True) -> np.ndarray:
    """One row for each block.  Where a page marks its article, whatever lies outside is around it."""
    least = 0 if any(b[1] == 1 for b in found) else -1
    rows = [
        (
            mark == 1 and marked, mark <= least and marked, link, min(len(text), 400) / 400, len(text) < 25, text[-1] in ".!?…:;\"'»”)",
            tag == "p", tag[:1] == "h" and tag[1:].isdigit(), tag in ("li", "td", "th", "dt", "dd"), "©" in text, 1.0,
        )
        for text, mark, _, tag, link in found
    ]
    return np.array(rows, dtype=np.float64).reshape(len(found), 11)


def fit(pages: list[str]) -> np.ndarray:
    """Weights of the block classifier.  A marked article's blocks are content; all others of its page are not."""
    data, labels = [], []
    for page in pages:
        found = blocks(page)
        if any(b[1] == 1 for b in found):
            truth = [b[1] == 1 for b in found]
            around = [(text, -1, *rest) for text, _, *rest in found]  # the same prose in a comment or a notice
            data += [features(found), features(found, marked=False), features(around)]
            labels += truth * 2 + [False] * len(found)
    weight = np.array([3.0, -3.0, -2.0, 2.0, -0.5, 0.5, 1.0, 0.5, -0.5, -2.0, -0.5])  # what holds without a marked page
    if data:
        x, y = np.concatenate(data), np.array(labels, dtype=np.float64)
        prior = weight.copy()
        for _ in range(12):  # Newton's method; the prior keeps the weights finite
            p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
            slope = x.T @ (p - y) + 0.5 * (weight - prior)
            weight -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.5 * np.eye(len(weight)), slope)
    return weight


def minimum_cut(odds: np.ndarray, edges: dict[tuple[int, int], float]) -> np.ndarray:
    """Which nodes stay with the content terminal in the cheapest cut."""
    ties: list[dict[int, float]] = [{} for _ in odds]
    for (a, b), capacity in edges.items():
        ties[a][b] = ties[b][a] = capacity
    left = odds.tolist()
    label: list[bool | None] = [None] * len(left)
    # A node whose own side outweighs all its ties is decided; its ties then pull its neighbours.
    ready = deque(range(len(left)))
    while ready:
        i = ready.popleft()
        if label[i] is None and abs(left[i]) >= sum(ties[i].values()):
            label[i] = left[i] > 0
            for j, capacity in ties[i].items():
                left[j] += capacity if label[i] else -capacity
                del ties[j][i]
                ready.append(j)
            ties[i] = {}
    # Maximum flow between the rest: push along shortest open paths from surplus to deficit.
    reached: dict[int, int] = {}
    sources = [i for i in range(len(left)) if label[i] is None and left[i] > 0]
    while True:
        sources = [i for i in sources if left[i] > 1e-9]
        reached, queue, end = dict.fromkeys(sources, -1), deque(sources), -1
        while queue and end < 0:
            i = queue.popleft()
            for j, capacity in ties[i].items():
                if capacity > 1e-9 and j not in reached:
                    reached[j] = i
                    if left[j] < -1e-9:
                        end = j
                        break
                    queue.append(j)
        if end < 0:
            break
        path = [end]
        while reached[path[-1]] >= 0:
            path.append(reached[path[-1]])
        flow = min(left[path[-1]], -left[end], *(ties[i][j] for j, i in zip(path, path[1:], strict=False)))
        for j, i in zip(path, path[1:], strict=False):
            ties[i][j] -= flow
            ties[j][i] += flow
        left[path[-1]] -= flow
        left[end] += flow
    return np.array([i in reached if label[i] is None else label[i] for i in range(len(left))], dtype=bool)


def extract(page: str | None, weight: np.ndarray) -> str:
    """The page's main text, one block a line."""
    found = blocks(page or "")
    if not found:
        return ""
    odds = np.clip(features(found) @ weight, -12, 12)
    edges: dict[tuple[int, int], float] = {}
    last_under: dict[int, int] = {}
    for i, (_, _, parent, _, _) in enumerate(found):
        if i:
            edges[i - 1, i] = NEAR if found[i - 1][2] == parent else FAR
        if parent in last_under and last_under[parent] != i - 1:
            edges[last_under[parent], i] = FAR
        last_under[parent] = i
    return "\n".join(b[0] for b, keep in zip(found, minimum_cut(odds, edges), strict=True) if keep)


def train(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = SAMPLE) -> np.ndarray:
    """Fit the block classifier on at most ``sample`` pages."""
    rows = pages.select(id_col, html_col).filter(F.col(html_col).isNotNull())
    return fit([r[1] for r in bounded_sample(rows, sample, id_col).collect()])


def extract_pages(pages: DataFrame, weight: np.ndarray, html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page."""

    def score(documents: list[str | None]) -> dict:
        texts = [extract(page, weight) for page in documents]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return map_texts(pages, html_col, ["page_id", "url"], "page_id bigint, url string, text string, n_chars bigint", score)

"""The main text of web pages, by boosted trees over the features of page elements.

Every block element gets a probability of holding article text.  Labels are then
chosen for the page as a whole: below an element that is left out, nothing is
kept.  Among all labellings without such a contradiction, the likeliest wins.

The trees are trained on pages that `layouts` puts together from the parts that
sites use, in many orders and under many names, so no labelled pages are needed.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.boosting import BoostedTrees, fit_trees

TRAINING_PAGES = 1200

# Groups of block elements that the features tell apart.
GROUPS = (
    ("nav", "menu"), ("header",), ("footer",), ("aside",), ("article", "main"), ("section",), ("div", "center"), ("p",), ("ul", "ol", "dl"),
    ("li", "dt", "dd"), ("table", "thead", "tbody", "tr", "td", "th", "caption"), ("form", "fieldset", "button", "select", "option", "label", "dialog"),
    ("h1",), ("h2", "h3", "h4", "h5", "h6"), ("blockquote", "pre", "figure", "figcaption", "address", "details", "summary"), ("body",),
)
_GROUP = {tag: i for i, tags in enumerate(GROUPS) for tag in tags}
_HIDDEN = frozenset(("script", "style", "head", "title", "template", "noscript", "textarea", "iframe", "svg", "object", "canvas"))
_VOID = frozenset(("br", "hr", "img", "input", "meta", "link", "wbr", "col", "source", "embed", "area", "base", "track"))
_ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

GOOD_NAMES = ("article", "content", "entry", "main", "post", "story", "text", "body")
BAD_NAMES = (
    "nav", "menu", "sidebar", "widget", "related", "recommended", "footer", "header", "masthead", "breadcrumb", "share", "social", "tags", "pagination",
    "toolbar", "byline", "links",
)
NOTICE_NAMES = ("ad", "ads", "advert", "banner", "sponsor", "sponsored", "promo", "cookie", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "signup", "login", "alert")
COMMENT_NAMES = ("comment", "comments", "commentlist", "reply", "replies", "respond", "disqus", "discussion", "reviews")
_NAMES = {name: i for i, names in enumerate((GOOD_NAMES, BAD_NAMES, NOTICE_NAMES, COMMENT_NAMES)) for name in names}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*+)>|<[!?/][^>]*>|[^<]+|<", re.DOTALL)
_ATTRIBUTE = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
N_FEATURES = len(GROUPS) + 22


class Page:
    """The block elements of a page, parents before children, and its text runs in order."""

    def __init__(self, html: str):
        self.group, self.parent, self.names = [len(GROUPS) - 1], [-1], [(0, 0, 0, 0)]
        self.own, self.linked, self.marks = [0], [0], [0]
        self.runs: list[tuple[int, str]] = []  # (element, text); an empty text is a break
        self._read(html)

    def _open(self, tag: str, attributes: str, parent: int) -> int:
        counts = [0, 0, 0, 0]
        if "=" in attributes:
            for value in _ATTRIBUTE.findall(attributes):
                for word in _WORD.findall(value.lower()):
                    if word in _NAMES:
                        counts[_NAMES[word]] += 1
        self.group.append(_GROUP[tag])
        self.parent.append(parent)
        self.names.append(tuple(counts))
        for values in (self.own, self.linked, self.marks):
            values.append(0)
        return len(self.group) - 1

    def _read(self, html: str) -> None:
        open_: list[tuple[str, int]] = [("", 0)]
        opened: Counter[str] = Counter()
        unclosed = set()  # hidden elements whose end was looked for in vain
        links, at = 0, 0
        # Behind the last ">" no tag can end: the rest is text, up to an open comment.
        last = html.rfind(">")
        while at < len(html):
            m = _TOKEN.match(html, at) if at <= last else None
            tag = m[2] if m else None
            text = m[0] if m else html[at:].partition("<!--")[0]
            at = m.end() if m else len(html)
            if tag is None:
                if text and (not m or text[0] != "<" or text == "<"):
                    text = unescape(text)
                    element = open_[-1][1]
                    size = len(text.strip())
                    self.runs.append((element, text))
                    self.own[element] += size
                    self.linked[element] += size if links else 0
                    self.marks[element] += text.count(".") + text.count(",")
                continue
            tag = tag.lower()
            if tag == "a":
                links = 0 if m[1] else 1
            elif tag in _HIDDEN:
                if not m[1] and not m[3].endswith("/"):
                    end = None if tag in unclosed else re.compile(f"</{tag}\\s*>", re.IGNORECASE).search(html, at)
                    if not end:
                        unclosed.add(tag)
                    at = end.end() if end else (at if tag in ("head", "noscript") else len(html))
            elif tag == "br" or tag == "hr":
                self.runs.append((open_[-1][1], ""))
            elif tag in _GROUP and tag != "body":
                self.runs.append((open_[-1][1], ""))
                if m[1]:
                    while opened[tag]:
                        ended = open_.pop()[0]
                        opened[ended] -= 1
                        if ended == tag:
                            break
                else:
                    if open_[-1][0] == "p" or open_[-1][0] in _ENDS_ITSELF.get(tag, ()):
                        opened[open_.pop()[0]] -= 1
                    open_.append((tag, self._open(tag, m[3], open_[-1][1])))
                    opened[tag] += 1

    def features(self) -> np.ndarray:
        """One row an element: its kind, names, place, and the text below it."""
        n = len(self.group)
        parent = np.array(self.parent)
        text, linked, marks, elements = (list(v) for v in (self.own, self.linked, self.marks, [1] * n))
        children, place, depth = [0] * n, [0] * n, [0] * n
        above = [self.names[0]] * n
        inside, before = [0] * n, [0] * n
        seen = 0
        for i in range(n):
            p = self.parent[i]
            if i:
                place[i], depth[i] = children[p], depth[p] + 1
                children[p] += 1
                above[i] = tuple(min(3, a + b) for a, b in zip(above[p], self.names[p], strict=True))
                inside[i] = inside[p] or self.group[p] == 4
            before[i] = seen
            seen += self.own[i]
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            text[p] += text[i]
            linked[p] += linked[i]
            marks[p] += marks[i]
            elements[p] += elements[i]
        out = np.zeros((n, N_FEATURES), np.float32)
        out[np.arange(n), self.group] = 1
        size, total = np.array(text, float), max(1, text[0])
        k = len(GROUPS)
        out[:, k : k + 4], out[:, k + 4 : k + 8] = self.names, above
        up = np.maximum(parent, 0)
        more = (
            np.log1p(size), np.log1p(self.own), np.array(linked) / np.maximum(1, size), np.array(marks) / np.maximum(1, size), size / total,
            size / np.array(elements), np.array(depth), np.array(place), np.array(children)[up], np.array(before) / total, size / np.maximum(1, size[up]),
            np.array(inside), np.array(self.group)[up], np.array(elements),
        )
        out[:, k + 8 :] = np.column_stack(more)
        return out

    def keep(self, margins: np.ndarray) -> list[bool]:
        """The likeliest labels in which nothing below a left-out element is kept."""
        n = len(self.parent)
        kept = (-np.logaddexp(0, -margins)).tolist()
        left = (-np.logaddexp(0, margins)).tolist()
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            kept[p] += max(kept[i], left[i])
            left[p] += left[i]
        out = [True] * n
        for i in range(1, n):
            out[i] = out[self.parent[i]] and kept[i] >= left[i]
        return out

    def text(self, keep: list[bool]) -> str:
        """Kept text with white space turned into single spaces and blocks joined by one."""
        return " ".join("".join(text or " " for element, text in self.runs if keep[element] or not text).split())


def layouts(pages: int, seed: int = 7) -> list[str]:
    """Made-up pages for training; article text consists of the letter m, all other text of x."""
    r = random.Random(seed)

    def words(letter: str, low: int, high: int) -> str:
        n = r.randint(low, high)
        return " ".join(letter * r.randint(1, 9) + (r.choice((".", ",")) if r.random() < 0.15 else "") for _ in range(n)) + "."

    def named(names: tuple[str, ...], tags: tuple[str, ...], inner: str) -> str:
        # A paragraph would end where another begins.
        tag = r.choice([t for t in tags if t != "p" or "<p>" not in inner])
        name = r.choice(names)
        style = r.choice(("", f' class="{name}"', f' id="{name}"', f' class="{name}-{r.choice(("box", "area", "wrap", "list"))}"', f' class="x1 {name}"'))
        if tag in ("div", "section", "ul", "ol", "p") and not style:
            style = f' class="{name}"'
        return f"<{tag}{style}>{inner}</{tag}>"

    def link_list(letter: str = "x") -> str:
        items = "".join(f'<li><a href="/">{words(letter, 1, 5)}</a></li>' for _ in range(r.randint(2, 12)))
        return f"<ul>{items}</ul>"

    def prose(letter: str, low: int, high: int) -> str:
        return "".join(f"<p>{words(letter, 1, r.choice((8, 40, 150)))}</p>" for _ in range(r.randint(low, high)))

    def advert() -> str:
        return named(NOTICE_NAMES, ("div", "div", "aside", "section", "p"), r.choice((words("x", 2, 30), prose("x", 1, 2), f'<a href="/">{words("x", 2, 9)}</a>')))

    def form() -> str:
        return f'<form>{r.choice(("", "<p>" + words("x", 2, 15) + "</p>"))}<label>{words("x", 1, 3)}</label><input><button>{words("x", 1, 2)}</button></form>'

    def sidebar() -> str:
        return named(BAD_NAMES[2:6], ("aside", "div", "section"), f"<h3>{words('x', 1, 4)}</h3>" + r.choice((link_list(), prose("x", 1, 3), link_list() + words("x", 3, 20))))

    def comments() -> str:
        each = [r.choice(("<li>{}</li>", '<div class="comment">{}</div>', "<article>{}</article>", "{}")).format(prose("x", 1, 2)) for _ in range(r.randint(1, 8))]
        return named(COMMENT_NAMES, ("div", "section", "ol"), f"<h{r.choice('234')}>{words('x', 1, 3)}</h3>" * r.randint(0, 1) + "".join(each) + r.choice(("", form())))

    def article() -> str:
        parts = [f"<p>{words('m', 1, r.choice((10, 50, 200)))}" + r.choice(("</p>", "</p>", "<br>")) for _ in range(r.choice((1, 2, 3, r.randint(1, 12), r.randint(4, 20))))]
        for extra in (
            f"<ul>{''.join(f'<li>{words(chr(109), 1, 20)}</li>' for _ in range(r.randint(2, 6)))}</ul>", f"<h2>{words('m', 1, 6)}</h2>",
            f"<blockquote>{prose('m', 1, 2)}</blockquote>", f"<table><tr><td>{words('m', 1, 4)}</td><td>{words('m', 1, 4)}</td></tr></table>",
            f"<div>{words('m', 5, 60)}</div>", f"<pre>{words('m', 3, 30)}</pre>", f"<figure><figcaption>{words('m', 2, 12)}</figcaption></figure>",
            advert(), advert(), form(), named(BAD_NAMES[8:12], ("div", "ul", "p"), f'<a href="/">{words("x", 1, 2)}</a>'),
        ):
            if r.random() < 0.2:
                parts.insert(r.randint(0, len(parts)), extra)
        title = f"<h1>{words('m', 1, 10)}</h1>" if r.random() < 0.8 else ""
        if title and r.random() < 0.2:
            title = f"<header>{title}</header>"
        inner = title + "".join(parts)
        if r.random() < 0.25:
            inner = f"<div>{inner}</div>"
        plain = r.random()
        if plain < 0.25:
            return inner
        if plain < 0.35:
            return f"<div>{inner}</div>"
        if plain < 0.45:
            side = r.choice(("", f"<td>{link_list()}</td>"))
            return f"<table><tr>{side}<td>{inner}</td></tr></table>"
        if r.random() < 0.6:
            return r.choice(("<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>")).format(inner)
        return named(GOOD_NAMES, ("div", "section", "div"), inner)

    out = []
    for _ in range(pages):
        top = [named(("nav", "menu"), ("nav", "div", "ul"), link_list()), named(("header", "masthead"), ("header", "div"), words("x", 1, 12))]
        top += [advert(), advert(), sidebar(), f"<p>{words('x', 1, 4)}</p>", form()]
        bare = r.random() < 0.2  # little or nothing around the article
        top = [x for x in top if r.random() < (0.1 if bare else 0.5)]
        r.shuffle(top)
        middle = article()
        if r.random() < 0.3:
            middle = f"<div>{middle}{r.choice(('', comments(), sidebar()))}</div>"
        bottom = [comments(), sidebar(), advert(), form()]
        bottom = [x for x in bottom if r.random() < (0.1 if bare else 0.35)]
        footer = named(("footer",), ("footer", "footer", "div"), r.choice((words("x", 2, 30), link_list() + words("x", 2, 9), f"<p>{words('x', 2, 25)}</p>")))
        out.append("<html><head><title>x</title></head><body>" + "".join([*top, middle, *bottom, footer if r.random() < (0.3 if bare else 0.9) else ""]) + "</body></html>")
    return out


@cache
def trained_trees(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Trees for the probability that an element holds article text."""
    features, labels = [], []
    for html in layouts(pages):
        page = Page(html)
        label = [False] * len(page.parent)
        for element, text in page.runs:
            label[element] |= "m" in text
        for i in range(len(label) - 1, 0, -1):
            label[page.parent[i]] |= label[i]
        features.append(page.features()[1:])
        labels += label[1:]
    return fit_trees(np.concatenate(features), np.array(labels, float), trees=80)


def extract(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The main text of each page; empty if it has none."""
    out = []
    for k in range(0, len(pages), 500):
        read = [Page(html) for html in pages[k : k + 500]]
        margins = trees.margin(np.concatenate([p.features() for p in read]))
        at = 0
        for page in read:
            n = len(page.parent)
            out.append(page.text(page.keep(margins[at : at + n])))
            at += n
    return out


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """`pages` with the main text of their html as `text`, and its length in code points as `n_chars`.

    Null and empty html give an empty text; html without markup is all text.
    Every row is kept, repeated ones too; existing columns of the two names are
    replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(trained_trees())

    @F.arrow_udf("string")
    def text(html: pa.Array) -> pa.Array:
        return pa.array(extract(html.fill_null("").to_pylist(), sent.value), pa.string())

    return pages.withColumn("text", text(F.col(html_col))).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags. Each block is described by
its word count and link density, those of its neighbours, what encloses it and
whether the page's title came before. What tags or names tell to be a menu, a form,
a comment and the like is left out. For all other blocks a small decision tree,
fitted on labelled pages with and without telling names, tells article text from the
rest.
"""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketrank.llm.words import with_columns

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title|iframe)\b(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+>"
                    r".*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)",
                    re.S | re.I)
_HINT = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ASIDE_TAGS = set("nav footer aside menu button dialog".split())
MAIN_TAGS = {"article", "main"}
ASIDE_WORDS = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disclaimer footer menu modal nav navbar navigation newsletter notice popup promo related "
                  "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
MAIN_WORDS = set("article content entry main post story".split())
COMMENT_WORDS = {"comment", "comments", "respond"}
STATE_WORDS = {"has", "no", "with", "without"}  # has-sidebar tells of the page, not of the element


_NOT, _NAMED, _SURE = range(3)  # aside: no, by a name that may also tell of the layout, by its tag or as a comment


class _Open:
    __slots__ = ("tag", "aside", "main", "link", "forms")

    def __init__(self, tag, aside, main, link, forms):
        self.tag, self.aside, self.main, self.link, self.forms = tag, aside, main, link, forms


def _hints(attributes: str) -> tuple[set[str], bool]:
    """Words of the class, id and role names, and whether one name has only main-content words."""
    names = [[w for w in re.split(r"[^a-z]+", name) if w]
             for _, value in _HINT.findall(attributes) for name in value.lower().strip("\"'").split()]
    names = [n for n in names if n and n[0] not in STATE_WORDS]
    return {w for n in names for w in n}, any(MAIN_WORDS.issuperset(n) for n in names)


def blocks(page: str) -> list[dict]:
    """Text blocks in page order: text, words, linked (words inside links), aside and main
    (what encloses the block), heading and label (the value of a ``data-label`` attribute).

    Also titled (the first h1 came before or is this block) and legal (a copyright or consent phrase).
    A form is aside unless it holds an h1, article or main element: then it wraps the page. So does an
    element whose class, id or role says aside if it holds an h1 or main element; main content in it is
    not aside then.
    """
    out, stack, parts = [], [_Open("", _NOT, False, False, ())], []
    wrapping: set[int] = set()  # forms (and, negative, named elements) that hold the page
    forms = linked = 0
    titled = False
    label = None

    def close():
        nonlocal linked, label
        text = " ".join("".join(parts).split())
        if text:
            top = stack[-1]
            out.append({"text": text, "words": text.count(" ") + 1, "linked": linked, "aside": top.aside > _NOT,
                        "main": top.main, "heading": any(x.tag in _HEADINGS for x in stack[-3:]), "label": label,
                        "forms": top.forms, "titled": titled, "legal": bool(_LEGAL.search(text))})
        parts.clear()
        linked = 0

    def add(text):
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            if stack[-1].link:
                linked += len(text.split())

    at = 0
    for m in _TOKEN.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in _BARRIERS and tag not in _BARRIERS:
                    break
        elif tag not in VOID and not m[4].endswith("/"):
            if tag not in INLINE:  # a new block ends open paragraphs and inline tags
                while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag in INLINE):
                    stack.pop()
            hints, named_main = _hints(m[4])
            top = stack[-1]
            holds_main = tag in MAIN_TAGS and not hints & COMMENT_WORDS or named_main and tag not in ASIDE_TAGS
            own, aside, inside = _NOT, top.aside, top.forms
            if tag in ASIDE_TAGS or tag == "header" and not top.main:
                own = _SURE
            elif hints & ASIDE_WORDS and not holds_main and tag not in ("html", "body"):
                own = _SURE if hints & COMMENT_WORDS else _NAMED
            if tag == "main":
                aside = _NOT
            elif holds_main and aside == _NAMED:
                aside = _NOT
            if tag in ("h1", "main", "article"):
                wrapping.update(i for i in inside if i > 0 or tag != "article")
                titled |= tag == "h1"
            elif tag == "form" or own == _NAMED:
                forms += 1
                inside = (*inside, forms if tag == "form" else -forms)
            stack.append(_Open(tag, max(aside, own), top.main or tag in MAIN_TAGS or bool(hints & MAIN_WORDS),
                               top.link or tag == "a", inside))
            if "data-label" in m[4]:
                label = "data-label=1" in m[4]
    add(page[at:])
    close()
    for b in out:
        b["aside"] = b["aside"] or not wrapping.issuperset(b["forms"])
        b["titled"] = b["titled"] or not titled  # without an h1 no block comes before it
    return out


_LEGAL = re.compile(r"©|\(c\) ?\d|all rights reserved|\bcookies?\b.{0,80}\b(accept|agree|consent|experience|site)\b", re.I)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BARRIERS = {"article", "main", "section", "div", "nav", "aside", "footer", "header", "form", "table", "body"}

FEATURES = ["words", "link density", "words before", "link density before", "words after", "link density after",
            "main", "heading", "titled", "legal"]


def features(found: list[dict]) -> np.ndarray:
    """One row of :data:`FEATURES` for each block; a missing neighbour counts as 0 words."""
    own = np.array([(b["words"], b["linked"] / b["words"]) for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([(b["main"], b["heading"], b["titled"], b["legal"]) for b in found], float).reshape(-1, 4)
    return np.hstack([own, np.vstack([edge, own[:-1]])[:len(own)], np.vstack([own[1:], edge])[:len(own)], place])


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 6):
    """A decision tree by Gini impurity: a number (share of label 1) or (feature, threshold, low, high)."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, None, None)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= cut
            cost = sum(len(p) * p.mean() * (1 - p.mean()) for p in (y[low], y[~low]))
            if cost < best[0]:
                best = (cost, f, float(cut))
    if best[1] is None:
        return float(y.mean())
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)


def predict(tree, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree >= 0.5


# Made-up pages; data-label=1 marks article text and data-label=0 the rest, up to the next mark.
LABELLED_PAGES = [
    """<header data-label=0><a href=/>Daily Post</a><p>News that matters to all of us every day</p></header>
    <nav><ul><li><a href=/a>World</a><li><a href=/b>Sport</a></ul></nav><article data-label=1><h1>Rain ends drought</h1>
    <p>After nine dry weeks the first rain fell on Monday, and farmers across the valley were relieved to see it.</p>
    <p>Finally.</p><p>See the <a href=/c>full report</a> for the figures of each district.</p><ul><li>Two dams are full.
    </ul><aside data-label=0>Our reporters have covered the weather in this region for more than thirty years.</aside>
    <p data-label=1>More rain is expected.</p><section class=comments data-label=0><p>Great article, thank you so much for
    writing about our valley and its farmers!</p></section></article><footer data-label=0>All rights reserved.</footer>""",
    """<div class=menu data-label=0><a href=/>Home</a></div><div class=cookie-notice>We use cookies to give you the best
    experience on our site, and by reading on you agree to that.</div><div id=content data-label=1><h2>Bread at home</h2>
    <p>Mix flour, water, salt and yeast, and let the dough rest in a warm place for about two hours before baking.</p>
    <p>Bake it.</p><div class=ad data-label=0>Buy the best knives for your kitchen at half the price this week only.</div>
    <p data-label=1>Let the loaf cool before you cut it, or the crumb will be sticky.</p></div>
    <div class=sidebar data-label=0><h3>Popular</h3><p>The ten best recipes for soup that our readers cooked last winter.
    </p></div><form><p>Enter your address here to get a letter with new recipes every week.</p></form>""",
    """<body><p data-label=0><a href=/1>One</a> <a href=/2>Two</a> <a href=/3>Three</a></p><h1 data-label=1>A walk</h1>
    <p>We left the village early in the morning and followed the river to the old mill, where we had our breakfast.</p>
    <p>Then the path climbed through the woods for an hour, and at the top we could see the lake and the hills.</p>
    <p>It was quiet.</p><p>On the way back we took the road, as it had begun to snow and the light was going fast.</p>
    <p data-label=0><a href=/4>Next page</a></p><p><a href=/5>Imprint</a> <a href=/6>Contact</a></p>""",
    """<main data-label=1><h1>Notes</h1><p>Short.</p><p>Also short.</p><table><tr><td>Height</td><td>12 m</td></tr></table>
    <p><a href=/s>Source</a></p><p><a href=/t>Source of the figures</a></p></main><nav data-label=0><p>Read more about towers</p></nav>
    <footer><p>This site is run by volunteers who like to write about towers and other tall buildings.</p></footer>""",
    """<body class="has-sidebar social"><form id=page><div class=menu data-label=0><a href=/>Start</a></div>
    <div class="content no-sidebar" data-label=1><h1>The old bridge</h1><p>The bridge was built by the masons of the town
    and has carried carts, cattle and cars over the river ever since.</p><p>It still stands.</p></div>
    <div class=sidebar data-label=0><p>Sign up here and we will send you a picture of a bridge on every day of the year.
    </p></div></form></body>""",
    """<nav data-label=0><a href=/>Start</a> <a href=/b>Letters</a></nav><article data-label=1><h1>A letter</h1><p>All rights
    reserved.</p><p>You wrote that the notice at the end of each page tells the reader nothing, and you are right.</p>
    <p>© 1998 the author</p><p>Yours</p><p>All rights reserved.</p></article><footer data-label=0>© the paper</footer>""",
]


def plain_pages(count: int, seed: int = 1) -> list[str]:
    """Labelled pages whose tags and names tell nothing, so that only counts, links and places do.

    Most have a menu, perhaps a notice, a title, paragraphs of very different lengths,
    perhaps links to other pages, and a last line; every sixth has paragraphs alone.
    The words carry no meaning.
    """
    rng = random.Random(seed)

    def words(low, high):
        return "word " * rng.randint(low, high)

    def links(number, low, high):
        parts = [f"<a href=/{i}>{words(low, high)}</a>" for i in range(number)]
        return "".join(f"<div>{p}</div>" for p in parts) if rng.random() < 0.6 else f"<p>{' '.join(parts)}</p>"

    pages = []
    for i in range(count):
        if i % 6 == 0:
            bare = "".join(f"<p>{words(5, 120)}</p>" for _ in range(rng.randint(1, 3)))
            pages.append(f"<div data-label=1></div>{rng.choice(['{}', '<article>{}</article>']).format(bare)}")
            continue
        page = ["<body><div data-label=0></div>", links(rng.randint(2, 9), 1, 3)]
        if rng.random() < 0.6:
            page.append(f"<p>{words(4, 45)}{rng.choice(['', '<a href=/>word</a>'])}</p>")
        page.append(f"<div data-label=1></div><h1>{words(1, 14)}</h1>")
        for _ in range(rng.randint(2, 12)):
            text = words(*rng.choice([(1, 6), (7, 30), (20, 150)]))
            if rng.random() < 0.15:
                text += f"<a href=/>{words(1, 4)}</a>" + words(2, 9)
            page.append(rng.choice(["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<h2>{}</h2>"]).format(text))
        page.append("<div data-label=0></div>")
        if rng.random() < 0.7:
            page.append(links(rng.randint(2, 7), 1, 12))
        page.append(rng.choice(["<p>© 2024 {}</p>", "<div>{}All rights reserved</div>"]).format(words(1, 12)))
        pages.append("".join(page))
    return pages


def block_tree(pages: list[str] | None = None):
    """The decision tree fitted on labelled pages, by default some with telling names and some without."""
    tables = [blocks(p) for p in (pages or 4 * LABELLED_PAGES + plain_pages(120))]
    x, y = np.vstack([features(t) for t in tables]), np.array([b["label"] for t in tables for b in t], float)
    judged = np.array([not b["aside"] for t in tables for b in t])
    return fit_tree(x[judged], y[judged])


def is_article(found: list[dict], tree) -> list[bool]:
    """Whether each block of a page is article text."""
    return [not b["aside"] and predict(tree, row) for b, row in zip(found, features(found))]


def main_text(page: str | None, tree) -> str:
    """Article blocks joined by an empty line; each has single blanks for white space."""
    found = blocks(page or "")
    return "\n\n".join(b["text"] for b, keep in zip(found, is_article(found, tree)) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text",
                      labelled: list[str] | None = None) -> DataFrame:
    """Add the main text of every page; null, empty and text-free pages have an empty text.

    Pages of any length are read whole, and repeated rows have equal texts. Other
    columns pass through; one named like the new column is replaced.
    """
    tree = block_tree(labelled)

    def compute():
        return lambda rows: [pa.array([main_text(p, tree) for p in rows.to_pylist()], pa.string())]

    return with_columns(pages, html_col, [T.StructField(text_col, T.StringType())], compute)

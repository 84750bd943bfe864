"""The main text of web pages, by classifying their flat text blocks.

A page is cut into text blocks at its block-level tags.  A decision tree keeps
or drops each block by its number of words and share of linked words, those of
the blocks before and after it, and the kind of element it stands in.  The
tree is grown from ``LABELLED_PAGES``, a small table of labelled blocks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)[^>]*>?",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no text of the page.
_SILENT = frozenset("script style noscript template textarea select option svg math iframe object head title button canvas audio video".split())
#: Elements that don't end a text block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr input".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements beside the article, and words in an element's class, id or role that say the same.
_ASIDE = frozenset("nav footer aside form menu dialog fieldset".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_MAIN = frozenset(["article", "main"])
_MAIN_WORDS = frozenset("article articlebody body content entry main maincontent post story".split())
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    words: int
    linked: int
    aside: bool
    main: bool
    heading: bool


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, character references decoded, white space runs made single spaces."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0
    open_: list[tuple[str, bool, bool]] = []  # element, whether it or one around it stands aside, whether one is the main part
    links = 0
    heading = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            aside, main = open_[-1][1:] if open_ else (False, False)
            n = text.count(" ") + 1
            blocks.append(Block(text, n, min(linked, n), aside, main, heading))
        parts.clear()
        linked = 0

    at, silent = 0, None
    while True:
        token = _TOKEN.search(page, at)
        text = page[at : token.start()] if token else page[at:]
        parts.append(text)
        if links:
            linked += len(text.split())
        if not token:
            break
        at = token.end()
        name = (token[2] or token[5] or "").lower()
        if not name:
            continue
        ending = bool(token[1] or token[4])
        if name in _SILENT and not ending:
            stop = re.compile(f"</{re.escape(name)}[\\s/>]|</{re.escape(name)}$", re.I).search(page, at)
            if name in ("head", "option", "button", "object", "select") and not stop:
                continue
            at = stop.start() if stop else len(page)
            silent = name
            continue
        if ending and name == silent:
            silent = None
            continue
        if name == "a":
            links = 0 if ending else 1
        if name in _INLINE:
            continue
        close()
        if name[0] == "h" and name[1:].isdigit():
            heading = not ending
        if name in _VOID:
            continue
        if ending:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    del open_[i:]
                    break
            continue
        if name in ("p", "li", "tr", "td", "th", "dt", "dd") and open_ and open_[-1][0] == name:
            open_.pop()
        aside, main = open_[-1][1:] if open_ else (False, False)
        words = {w for m in _NAMES.finditer(token[3] or "") for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())}
        if name in _MAIN and not aside:
            main = True
        elif name not in ("body", "html"):
            main = main or bool(words & _MAIN_WORDS and not words & _ASIDE_WORDS)
            aside = aside or name in _ASIDE or bool(words & _ASIDE_WORDS) or (name == "header" and not main)
        open_.append((name, aside, main))
    close()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """Per block: words and link density of it, the one before and the one after; aside, main, heading."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    before, after = np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:]
    place = np.array([(b.aside, b.main, b.heading) for b in blocks], float).reshape(-1, 3)
    return np.hstack([own, before, after, place])


#: Labelled blocks: opening tags, words, linked words, and whether the block belongs to the article.  Made up for
#: training; a page per line group, in page order.
LABELLED_PAGES: list[list[tuple[str, int, int, bool]]] = [
    [("<nav><ul><li>", 1, 1, False), ("<li>", 2, 2, False), ("</ul></nav><div class=ad>", 9, 0, False), ("</div><article><h1>", 8, 0, True), ("</h1><p>", 60, 2, True), ("<p>", 4, 0, True), ("<p>", 35, 0, True), ("</article><footer>", 14, 1, False)],
    [("<header>", 6, 0, False), ("</header><main><h2>", 5, 0, True), ("</h2><p>", 3, 0, True), ("<p>", 120, 9, True), ("</main><aside>", 30, 2, False), ("</aside><div class=comments><p>", 45, 0, False), ("<p>", 12, 0, False)],
    [("<div>", 3, 3, False), ("<div>", 5, 5, False), ("</div></div><h1>", 7, 0, True), ("</h1><div>", 80, 3, True), ("<div>", 55, 0, True), ("<div>", 18, 1, True), ("</div></div></div><div>", 4, 4, False), ("<div>", 5, 2, False)],
    [("<form>", 8, 0, False), ("</form><div class=cookie>", 40, 1, False), ("</div><div class=content><p>", 22, 0, True), ("<ul><li>", 3, 0, True), ("<li>", 6, 1, True), ("</ul></div><div class=sidebar><p>", 28, 3, False), ("</div><footer><p>", 25, 0, False)],
    [("<p>", 2, 2, False), ("<p>", 1, 1, False), ("<p>", 48, 0, True), ("<p>", 33, 2, True), ("<p>", 64, 0, True), ("<p>", 6, 6, False), ("<p>", 3, 3, False)],
    [("<article><header><h1>", 9, 0, True), ("</h1></header><p>", 1, 0, True), ("<p>", 2, 2, True), ("<p>", 15, 15, True), ("<div class=share>", 3, 3, False), ("</div><div class=related>", 12, 12, False), ("</div><section class=comments>", 70, 0, False)],
]


@dataclass
class Tree:
    """A binary decision tree: go left where the feature is at most the threshold."""

    keep: bool
    feature: int = -1
    threshold: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    @classmethod
    def grow(cls, x: np.ndarray, y: np.ndarray, depth: int = 6) -> Tree:
        """Split where the Gini impurity falls most; ties go to the earlier feature and lower threshold."""
        node = cls(bool(y.mean() >= 0.5))
        if depth == 0 or y.min() == y.max():
            return node
        best = y.mean() * (1 - y.mean()) - 1e-9
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for t in (values[1:] + values[:-1]) / 2:
                low = x[:, f] <= t
                impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[low], y[~low])) / len(y)
                if impurity < best:
                    best, node.feature, node.threshold = impurity, f, float(t)
        if node.feature >= 0:
            low = x[:, node.feature] <= node.threshold
            node.left, node.right = cls.grow(x[low], y[low], depth - 1), cls.grow(x[~low], y[~low], depth - 1)
        return node

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.left is None or self.right is None:
            return np.full(len(x), self.keep)
        low = x[:, self.feature] <= self.threshold
        out = np.empty(len(x), bool)
        out[low], out[~low] = self.left.predict(x[low]), self.right.predict(x[~low])
        return out


def train() -> Tree:
    """Grow the tree from the labelled pages."""
    x, y = [], []
    for page in LABELLED_PAGES:
        parts = [tags + "<a>" + "link " * linked + "</a>" + "word " * (words - linked) for tags, words, linked, _ in page]
        x.append(features(text_blocks("".join(parts))))
        y += [keep for *_, keep in page]
    return Tree.grow(np.vstack(x), np.array(y, float))


def main_text(page: str | None, tree: Tree) -> str:
    """The kept blocks of one page, joined by single spaces."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    return " ".join(b.text for b, keep in zip(blocks, tree.predict(features(blocks))) if keep)


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars (its code points).

    A NULL or empty html, and a page without an article, give an empty text.
    Each row is handled by itself, so repeated rows give repeated results.
    """
    tree = train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")

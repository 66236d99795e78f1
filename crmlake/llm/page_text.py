"""The main text of web pages, block by block.

A page becomes a flat list of text blocks with their word counts and link densities.  A decision
tree, trained on the labelled pages of ``labelled_pages``, keeps the blocks of the article,
given a block's own figures, those of its neighbours, and what kind of container it stands in.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.labelled_pages import PAGES

#: Elements whose text isn't shown, or belongs to a control.
HIDDEN = {"script", "style", "noscript", "template", "title", "head", "iframe", "object", "svg", "canvas",
          "audio", "video", "select", "option", "button", "textarea", "datalist", "annotation", "annotation-xml"}
#: Elements that may stand in a head; any other ends it, as its end tag may be left out.
IN_HEAD = {"head", "title", "meta", "link", "script", "style", "base", "noscript", "template"}
#: Elements inside which a text block goes on.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "input", "ins", "kbd", "label", "mark", "meter", "nobr", "output", "picture", "progress", "q", "rp", "rt", "ruby", "s",
          "samp", "small", "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mfrac", "msqrt", "mroot", "msub", "msup", "msubsup",
          "munder", "mover", "munderover", "mtable", "mtr", "mtd", "mstyle", "mpadded", "mphantom", "mmultiscripts"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements around an article, and words in class, id or role that name such parts.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
AROUND_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "consent", "cookie", "cookies", "disclaimer", "disqus", "footer", "form", "gdpr", "login", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pager", "pagination", "popup", "promo", "promotion", "reader",
    "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget"}
#: Words that make a name one of a state, as in no-sidebar and comments-open.
STATES = {"no", "has", "with", "without", "open", "closed", "enabled", "disabled"}
#: Words that may stand beside those of AROUND_WORDS in the name of a part.  Within an article, names with any other word, as in
#: related-work or share-price, come from its headings or its subject.
PARTS = {"area", "articles", "bar", "block", "body", "box", "buttons", "container", "content", "count", "entry", "group", "icons", "inner",
         "item", "items", "links", "list", "main", "outer", "post", "posts", "reply", "section", "thread", "title", "wrap", "wrapper"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Blocks(HTMLParser):
    """Collects ``(text, words, linked words, around, in article, heading)`` of every text block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self.open, self.parts, self.links = [], [], [], []
        self.hidden = self.link = 0
        self.marked = False

    def kind(self, tag: str, attributes: list) -> int | None:
        """1 for an element around the article, 0 for the article itself, None for any other."""
        if tag in ("html", "body") or tag in HEADINGS:
            return None
        names = " ".join(v for k, v in attributes if v and k in ("class", "id", "role")).lower().split()
        parts = [set(re.split("[^a-z]+", name)) for name in names]
        parts = [part for part in parts if not AROUND_WORDS.isdisjoint(part) and STATES.isdisjoint(part)]
        if parts and self.state()[1]:
            parts = [part for part in parts if part - {""} <= AROUND_WORDS | PARTS]
        named = bool(parts)
        if tag in ARTICLE:
            # An article within another one may be a comment on it.
            if tag == "article" and named and self.state()[1]:
                return 1
            if tag == "main" or not (self.marked or named):
                self.clear_containers()
            self.marked = True
            return 0
        # A header within the article holds its title.
        return 1 if named or tag in AROUND and not (tag == "header" and self.state()[1]) else None

    def clear_containers(self) -> None:
        """What contains the article doesn't stand around it, whatever its name."""
        self.open[:] = [(tag, None if kind == 1 and tag not in AROUND - {"form"} else kind) for tag, kind in self.open]

    def state(self) -> tuple[int, int]:
        """Whether the text here stands around the article, and whether in it."""
        kinds = [k for _, k in self.open if k is not None]
        return int(1 in kinds), int(0 in kinds)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            heading = int(any(tag in HEADINGS for tag, _ in self.open))
            linked = len("".join(self.links).split())
            self.found.append((text, len(text.split()), linked, *self.state(), heading))
        self.parts, self.links = [], []

    def end_head(self) -> None:
        """Close a head that is still open, unless the parser is in one of its elements."""
        if self.open and self.open[-1][0] == "head":
            self.close_element("head")

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.close_element("head")
        elif tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
            if tag == "p":  # a paragraph ends the one before it
                self.close_element("p", until=INLINE | {"p"})
        self.hidden += tag in HIDDEN
        self.link += tag == "a"
        self.open.append((tag, self.kind(tag, attrs)))

    def finish(self) -> None:
        """Take in what is left at the end of the page, but for a tag that never ends."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self.end_block()

    def close_element(self, tag: str, until: set | None = None) -> None:
        """Close the innermost open ``tag`` and what is open inside it, but only through elements of ``until``."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                for name, _ in self.open[at:]:
                    self.hidden -= name in HIDDEN
                    self.link -= name == "a"
                del self.open[at:]
                return
            if until is not None and self.open[at][0] not in until:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self.close_element(tag)

    def handle_data(self, data):
        if self.hidden and data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            if self.link:
                self.links.append(data + " ")


def text_blocks(html: str) -> list[tuple]:
    """The text blocks of a page in order."""
    parser = Blocks()
    parser.feed(html)
    parser.finish()
    return parser.found


def block_features(blocks: list[tuple]) -> np.ndarray:
    """Per block: word count and link density of itself and both neighbours, container and heading flags."""
    own = np.array([(words, min(1.0, linked / words)) for _, words, linked, *_ in blocks], float).reshape(-1, 2)
    flags = np.array([b[3:] for b in blocks], float).reshape(-1, 3)
    edge = np.zeros((1, 2))
    # Whether the page marks its article at all tells what standing outside of it means.
    marked = np.full((len(blocks), 1), flags[:, 1].max(initial=0))
    return np.concatenate([own, np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge]), flags, marked], axis=1)


def grow_tree(features: np.ndarray, labels: np.ndarray, least: int = 2, depth: int = 6):
    """A binary decision tree by Gini impurity: a share of 1s, or ``(feature, threshold, below, above)``."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0) or len(labels) < 2 * least:
        return share
    best = (share * (1 - share) * len(labels) - 1e-9, None, None)
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            below = features[:, feature] < cut
            sides = labels[below], labels[~below]
            if min(map(len, sides)) >= least:
                impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
                best = min(best, (impurity, feature, cut), key=lambda b: b[0])
    if best[1] is None:
        return share
    below = features[:, best[1]] < best[2]
    return (best[1], best[2], grow_tree(features[below], labels[below], least, depth - 1),
            grow_tree(features[~below], labels[~below], least, depth - 1))


def is_article(tree, features: np.ndarray) -> np.ndarray:
    """Whether the tree gives each row a share of at least one half."""
    if not isinstance(tree, tuple):
        return np.full(len(features), tree >= 0.5)
    feature, cut, below, above = tree
    return np.where(features[:, feature] < cut, is_article(below, features), is_article(above, features))


def train_tree(pages: list[str] = PAGES):
    """The tree for labelled pages, whose article blocks start with ``+`` and the others with ``-``."""
    blocks = [text_blocks(page) for page in pages]
    labels = np.array([block[0].startswith("+") for page in blocks for block in page], float)
    # The mark isn't a word of its own, so the counts are those of the bare text.
    return grow_tree(np.concatenate([block_features(page) for page in blocks]), labels)


def extract_text(pages: DataFrame, tree=None) -> DataFrame:
    """``(page_id, url, text)``: the article of each of ``pages(page_id, url, html)``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by an empty line.  A null, empty or article-less page has an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(tree or train_tree())

    def extract(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1_000):
                batch, texts = whole.slice(at, 1_000), []
                for html in batch.column("html").to_pylist():
                    blocks = text_blocks(html or "")
                    keep = is_article(sent.value, block_features(blocks)) if blocks else []
                    texts.append("\n\n".join(b[0] for b, k in zip(blocks, keep) if k))
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")

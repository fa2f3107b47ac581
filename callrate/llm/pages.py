"""Main text of web pages, from the place where the pages of each host agree to keep it."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrate.llm.texts import map_texts
from callrate.session import materialize
from callrate.sources.files import read_table

PAGES = "pages"

# Elements whose content is never article text.
SKIPPED_TAGS = {
    "head", "title", "script", "style", "noscript", "template", "nav", "menu", "footer", "aside", "button",
    "select", "textarea", "dialog", "iframe", "object", "svg", "canvas", "audio", "video",
}
RAW_TAGS = {"script", "style", "textarea", "title", "iframe"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Elements that hold a piece of an article at most, never the whole.
PIECE_TAGS = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "pre", "blockquote", "address",
    "figure", "figcaption", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th", "hgroup", "header",
}
# Words in class, role and (outside articles) id that name something other than the article.
SKIPPED_WORDS = {
    "ad", "ads", "promo", "promotion", "breadcrumb", "breadcrumbs", "contentinfo", "pager", "pagination", "banner", "notice", "notices", "alert", "consent", "gdpr", "popup", "modal", "dialog",
    "newsletter", "subscribe", "share", "sharing", "social", "related", "recommended",
    "disqus", "reply", "replies", "respond", "responses", "discussion", "copyright",
}
SKIPPED_BEGINNINGS = ("advert", "comment", "cookie", "sponsor")
KEPT_BEGINNINGS = ("commentar", "commentat")
# Words that also name what stands around the whole page, as in ``content-sidebar-wrap`` or ``widget-container``.
LAYOUT_WORDS = {
    "nav", "navbar", "navigation", "menu", "masthead", "header", "footer", "sidebar", "complementary", "widget",
    "toolbar", "search", "login", "signup",
}
# Inside an article, where ids are mostly anchors made from headings, only these whole ids name something else.
SKIPPED_IDS = {
    "comments", "comment-#", "comment-list", "comment-form", "commentform", "comment-section", "comments-section",
    "disqus-thread", "respond", "reply-form", "related-posts", "related-articles", "related-stories",
    "recommended-posts", "share-buttons", "sharing-buttons", "social-share", "social-links", "newsletter-signup",
    "newsletter-form", "subscribe-form", "search-form", "searchform", "search-box", "login-form", "sidebar", "navbar",
    "breadcrumb", "breadcrumbs", "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# An open element that each start tag ends, and the elements beyond which it does not look.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
ENDS_PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "object"})

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^>]*+\Z""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# An element with a layout word, or a form, is left out unless it holds this share of the page's text outside links.
WRAPPER = 0.5
# A page votes for the innermost element that holds at least this share of its article text, or the article around it.
ENOUGH = 0.75


class Element:
    """An open or closed block element, and whether its content is left out.

    ``name`` is its part of the generalised path: tag and classes, numbers
    generalised. ``doubtful`` elements are left out unless they turn out to hold
    most of the page.
    """

    __slots__ = ("article", "depth", "doubtful", "inside", "main", "matched", "name", "parent", "size", "skipped", "tag")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parent, self.size = tag, parent, 0
        self.depth = parent.depth + 1 if parent else 0
        named = [(kind.lower(), a or b or c) for kind, a, b, c in NAMES.findall(attributes)] if attributes else []
        classes = [name for kind, value in named if kind == "class" for name in value.split()]
        self.name = ".".join([tag, *sorted({re.sub(r"\d+", "#", name) for name in classes})])
        roles = {value.lower() for kind, value in named if kind == "role"}
        self.main = tag == "main" or "main" in roles
        self.article = self.main or tag == "article" or "article" in roles or bool(parent and parent.article)
        self.skipped = bool(parent and parent.skipped) or tag in SKIPPED_TAGS or bool(HIDDEN.search(attributes))
        self.doubtful = tag == "form"
        if tag == "header" and not self.article:
            self.skipped = True
        if not self.skipped and tag not in ("html", "body", "main", "article"):
            ids = [value.strip().lower().replace("_", "-") for kind, value in named if kind == "id"]
            ids = [re.sub(r"\d+", "#", name) for name in ids]
            names = [name for kind, value in named if kind != "id" or not self.article for name in value.split()]
            names = [name for name in names if not re.match("(has|no|with)[-_]", name)]
            words = {word.lower() for name in names for word in WORDS.findall(name)}
            self.skipped = (
                not words.isdisjoint(SKIPPED_WORDS)
                or any(word.startswith(SKIPPED_BEGINNINGS) and not word.startswith(KEPT_BEGINNINGS) for word in words)
                or (self.article and tag not in HEADINGS and not SKIPPED_IDS.isdisjoint(ids))
            )
            self.doubtful |= not words.isdisjoint(LAYOUT_WORDS - {"header"} if self.article else LAYOUT_WORDS)

    @property
    def path(self) -> str:
        names, element = [], self
        while element.parent:
            names.append(element.name)
            element = element.parent
        return "/".join(["", *reversed(names)])


Block = tuple[Element, str, int]


def settle(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """The blocks that are left once each doubtful element is known to be a wrapper or not, with all sizes set.

    ``elements`` come with parents before their children.
    """
    for element, _, size in blocks:
        element.size += size
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.main |= element.main and not element.skipped
    least = WRAPPER * elements[0].size
    for element in elements[1:]:
        wraps = element.main or element.size >= least > 0
        element.skipped |= element.parent.skipped or (element.doubtful and not wraps)
        element.size = 0
    elements[0].size = 0
    blocks = [block for block in blocks if not block[0].skipped]
    for element, _, size in blocks:
        element.size += size
    for element in reversed(elements[1:]):
        element.parent.size += element.size
    return blocks


def read_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page, and its text blocks that may belong to an article, in page order.

    Each block comes with the element that holds it and its number of characters
    outside links. Unclosed and misplaced tags are read as browsers read them;
    white space inside a block becomes one space.
    """
    blocks: list[Block] = []
    stack = [Element("", "", None)]
    elements, open_tags = stack.copy(), Counter()
    parts: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            if text := " ".join("".join(parts).split()):
                blocks.append((stack[-1], text, max(0, len(text) - linked)))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].skipped:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if links else 0

    def close(tags: set[str], limits: set[str]) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                open_tags.subtract(element.tag for element in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in limits:
                return

    while found := MARKUP.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if found[1] or found[4]:
            if tag == "a":
                links = 0
            elif tag not in INLINE_TAGS and tag not in VOID_TAGS:
                flush()
                close({tag}, set())
        elif tag in VOID_TAGS:
            if tag == "hr":
                flush()
            elif tag == "br":
                add(" ")
        elif tag in INLINE_TAGS:
            links = 1 if tag == "a" else links
        else:
            flush()
            close(*ENDS.get(tag, ENDS_PARAGRAPH))
            attributes = found[3] or found[6] or ""
            if tag in RAW_TAGS:
                end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            stack.append(Element(tag, attributes, stack[-1]))
            elements.append(stack[-1])
            open_tags[tag] += 1
            links = 0
    add(html[at:])
    flush()
    return elements, settle(elements, blocks)


def best_path(elements: list[Element]) -> str | None:
    """Path of the article: the innermost container that holds enough of the page's text outside links.

    Inside an ``article`` or ``main`` element it is the outermost such element,
    so that a title or lead beside the container is not lost.
    """
    least = ENOUGH * elements[0].size
    holders = [element for element in elements if element.size >= least > 0 and element.tag not in PIECE_TAGS]
    best = max(holders, key=lambda element: element.depth, default=None)
    while best and best.parent and best.parent.article:
        best = best.parent
    return best.path if best else None


def blocks_inside(path: str | None, elements: list[Element], blocks: list[Block]) -> list[str]:
    """Texts of the blocks that lie in elements with this path, found from the top down."""
    names = path.split("/")[1:] if path is not None else []
    elements[0].matched, elements[0].inside = True, path is not None and not names
    for element in elements[1:]:
        element.matched = element.parent.matched and element.depth <= len(names) and element.name == names[element.depth - 1]
        element.inside = element.parent.inside or (element.matched and element.depth == len(names))
    return [text for element, text, _ in blocks if element.inside]


def extract_text(html: str, path: str | None) -> str:
    """Article text of a page: the blocks inside ``path``, or inside the page's own best path where that has none."""
    page = read_blocks(html)
    return "\n".join(blocks_inside(path, *page) or blocks_inside(best_path(page[0]), *page) or [text for _, text, _ in page[1]])


def vote(html: str) -> tuple[str | None]:
    return (best_path(read_blocks(html)[0]),)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id, url, text string``: the main text of each page, blocks joined by a line feed.

    Each page votes for the container that holds most of its text, or the whole
    article around that, written as a path of tags and classes with numbers
    generalised; the path with most votes
    on a host is where its pages are read. A page without that path is read at
    its own best place.

    One row per input row. A null or empty page, or one without text, gives an
    empty text; pages without a host are read on their own; repeated rows vote
    and are returned as often as they stand; a null id is kept.
    """
    host = F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    source = pages.select(
        F.col(id_col), F.col(url_col), host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )
    votes = map_texts(source.where("host != ''"), partial(map, vote), "path string", "host", "html")
    counted = votes.where("path IS NOT NULL").groupBy("host", "path").count()
    winners = counted.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path"))
    # Stored, so that Spark knows their size: while they are small, pages stay where they are and only winners move.
    winners = materialize(winners, "winners")

    @F.pandas_udf("string")
    def extract(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([extract_text(*page) for page in zip(html, path)], dtype=object)

    return source.join(winners, "host", "left").select(
        F.col(id_col), F.col(url_col), extract("html", "path").alias("text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: main text of every web page, with its number of characters."""
    found = extract_pages(read_table(spark, data_dir, PAGES))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))

"""Main text of web pages by deducing the template that pages of a host share.

Elements that occur equally often on every page of a host come from the same
template (Arasu and Garcia-Molina, 2003).  Their nesting frames the page, and
the frame that holds the article is the slot whose text is wanted.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import add_computed
from ridelake.llm.workspace import Workspace

#: Share of a host's pages on which an element must occur to belong to the template.
SUPPORT = 0.5
#: Pages of a host, and share of them, with one and the same block of text, from which that is template text too.
FIXED_PAGES, FIXED_SHARE = 10, 0.8

#: Inside a tag, no part may run over the start of another one: then a page full of unclosed tags takes no longer than others.
_TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|textarea|select|button)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:"(?:[^"<]|<(?![a-zA-Z/!?]))*+"|'(?:[^'<]|<(?![a-zA-Z/!?]))*+'|[^<>])*+)>"""
    r"""|<[!?/][^<>]*+>|([^<]+|<)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_FRAMES = frozenset("html body main article section nav header footer aside div form ul ol table figure dialog".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements, and whole names in class, id or role, of parts that are not the article.
_ASIDE_TAGS = frozenset("nav footer aside form dialog".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "footer comment comments responses disqus cookie cookies consent notice popup modal newsletter subscribe share social related "
    "widget search login pagination site-header site-footer site-nav main-nav main-menu side-bar cookie-banner cookie-notice "
    "ad-slot ad-banner ad-container share-buttons social-links related-posts related-articles newsletter-signup comment-list "
    "comments-area comments-section post-comments reader-comments user-comments".split()
)


def _frame_name(tag: str, attributes: str) -> str:
    names = {name for found in _NAMES.findall(attributes) for name in re.findall(r"[^\s./]+", "".join(found).lower())}
    return ".".join([tag, *sorted(names)])


def _is_aside(frame: str, in_article: bool) -> bool:
    tag, *names = frame.split(".")
    if tag in ("html", "body"):
        # their names tell what the page has somewhere, such as a sidebar
        return False
    return tag in _ASIDE_TAGS or (tag == "header" and not in_article) or not _ASIDE_NAMES.isdisjoint(names)


def page_blocks(page: str) -> tuple[Counter, list[tuple[str, str]]]:
    """How often each frame occurs on ``page``, and its blocks of text as ``(frame, text)``.

    A frame is written as the path of elements that lead to it.
    """
    frames, blocks, path, text = Counter(), [], [], []

    def close() -> None:
        if block := " ".join(html.unescape("".join(text)).split()):
            blocks.append(("/".join(path), block))
        text.clear()

    for _, closing, tag, attributes, words in _TOKENS.findall(page):
        if words:
            text.append(words)
        elif tag and (tag := tag.lower()) not in _INLINE:
            close()
            if tag in _FRAMES and not closing:
                path.append(_frame_name(tag, attributes))
                frames["/".join(path)] += 1
            elif tag in _FRAMES:
                open_tags = [frame.split(".")[0] for frame in path]
                if tag in open_tags:
                    del path[len(path) - 1 - open_tags[::-1].index(tag) :]
    close()
    return frames, blocks


def _wanted(frame: str, slot: str) -> bool:
    """Whether text of ``frame`` belongs to the article in ``slot``."""
    if frame != slot and not frame.startswith(slot + "/"):
        return False
    in_article = _in_article(slot)
    for part in frame[len(slot) :].split("/")[1:]:
        in_article = in_article or part.split(".")[0] in ("article", "main")
        if _is_aside(part, in_article):
            return False
    return True


def article_slot(sizes: dict[str, int]) -> str | None:
    """The frame that holds the article, given how much text lies directly in each frame.

    An ``article`` wins over ``main``, and that over others, of which the one with most text is taken.
    One whose own names are those of another part, as in "comments-open", counts like the others.
    """
    best = None
    for frame, size in sizes.items():
        parts = [p.split(".")[0] for p in frame.split("/")]
        marked = 2 if "article" in parts else 1 if "main" in parts else 0
        own = parts.index("article" if marked == 2 else "main") if marked else -1
        if any(_is_aside(p, False) for i, p in enumerate(frame.split("/")) if i != own):
            continue
        if marked:
            frame = "/".join(frame.split("/")[: own + 1])
            marked *= not _is_aside(frame.split("/")[own], False)
        best = max(best or (-1, -1, ""), (marked, size, frame))
    return best[2] if best else None


def _in_article(frame: str) -> bool:
    return re.search(r"(^|/)(article|main)(\.|/|$)", frame) is not None


def extract_text(page: str | None, slot: str | None = None, fixed: frozenset[str] = frozenset()) -> str:
    """The article of ``page``, one block a line, from the template's ``slot`` or else the page's own best frame.

    Outside elements that mark an article, blocks that are ``fixed`` text of the template are left out.
    """
    _, blocks = page_blocks(page or "")
    if slot is None or not any(_wanted(frame, slot) for frame, _ in blocks):
        slot = article_slot(_text_sizes(blocks))
    if slot is None:
        return ""
    return "\n".join(text for frame, text in blocks if _wanted(frame, slot) and (text not in fixed or _in_article(frame)))


def _text_sizes(blocks: list[tuple[str, str]]) -> Counter:
    sizes = Counter()
    for frame, text in blocks:
        sizes[frame] += len(text)
    return sizes


def page_templates(pages: DataFrame) -> DataFrame:
    """``(host, frames, fixed)``: the template's frames with their amount of text, and the text that nearly all pages repeat.

    ``pages`` has ``host``, ``page_id`` and ``html``.  Frames whose counts agree
    on every page have equal fingerprints and form a class; only classes that
    cover enough of the pages take part.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page_id, page in zip(batch["host"], batch["page_id"], batch["html"]):
                frames, blocks = page_blocks(page or "")
                sizes = _text_sizes(blocks)
                rows += [(host, page_id, frame, None, n, sizes[frame]) for frame, n in frames.items()]
                outside = {text for frame, text in blocks if not _in_article(frame)}
                rows += [(host, page_id, None, text, 1, 0) for text in outside]
            yield pd.DataFrame(rows, columns=["host", "page_id", "frame", "text", "uses", "size"])

    found = pages.mapInPandas(tokens, "host string, page_id string, frame string, text string, uses long, size long")
    counted = found.groupBy("host", "frame", "text").agg(
        F.count("*").alias("pages"),
        F.bit_xor(F.xxhash64("page_id", "uses")).alias("occurrences"),
        F.sum("size").alias("size"),
    )
    hosts = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    shared = counted.join(hosts, "host")
    frames = shared.where("frame IS NOT NULL").where(F.col("pages") >= SUPPORT * F.col("all_pages"))
    classes = frames.groupBy("host", "occurrences").agg(
        F.max("pages").alias("pages"), F.collect_list(F.struct("frame", "size")).alias("frames")
    )
    fixed = shared.where("frame IS NULL").where(
        (F.col("all_pages") >= FIXED_PAGES) & (F.col("pages") >= FIXED_SHARE * F.col("all_pages"))
    )
    return (
        classes.groupBy("host").agg(F.flatten(F.collect_list("frames")).alias("frames"))
        .join(fixed.groupBy("host").agg(F.collect_list("text").alias("fixed")), "host", "left")
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``: the text of its article, empty if there is none.

    Pages are grouped by the host in ``url``; those without one share a
    template.  A NULL or empty page has no text.  Character references are
    decoded, white space in a block becomes one space, and blocks stand on lines
    of their own in page order.  Repeated rows are extracted alike, and rows
    without a ``page_id`` like others.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    work = Workspace(pages.sparkSession, "pages")
    templates = work.save(page_templates(pages.select("host", F.col("page_id").cast("string").alias("page_id"), "html")))

    def extract(hosts: list, htmls: list, framed: list, repeated: list) -> list[list[str]]:
        slots: dict[str, tuple[str | None, frozenset[str]]] = {}
        texts = []
        for host, page, frames, fixed in zip(hosts, htmls, framed, repeated):
            if host not in slots:
                slots[host] = article_slot({f["frame"]: f["size"] for f in frames or []}), frozenset(fixed or [])
            texts.append(extract_text(page, *slots[host]))
        return [texts]

    return add_computed(pages.join(templates, "host", "left"), ["page_id", "url"], ["host", "html", "frames", "fixed"], extract, "text string", rows=256)

"""Main text of web pages, without the parts that a site repeats.

Every container element of a page is hashed with all text below it.  Spark counts on how
many pages of a host each such subtree occurs; one that recurs on a good share of them is part of
the site's template and is deleted wherever it stands, unless that took most of an article.  Elements that name their role (``nav``, ``footer``,
``class="ad"``) go even on hosts with few pages, but a name never deletes a page's main article.  Reader
comments and teasers go even where they are marked as articles.  If a page marks its article, only the article stays.

Paragraphs, headings and list items are not hashed on their own: a page published twice keeps
its text.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import map_columns, source_columns
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.session import stored

MIN_PAGES = 5
MIN_SHARE = 0.05        # of a host's pages; small tables and lists recur by chance on large hosts
WHOLE_PAGE = -1         # stands among a page's subtrees, to count the host's pages

# A comment, a declaration or a tag; a quoted value may hold ">".  The last form is a tag cut off by the page's end.
MARKUP = re.compile(r"""<!--|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+)>"""
                    r"""|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>|<[A-Za-z/!?][^>]*+\Z""")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
CONTAINER = frozenset("aside details div dl fieldset figure footer form header menu nav ol section table ul".split())
PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6".split())
CHROME = frozenset("aside button dialog footer form header menu nav select svg".split())
ROLES = frozenset("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
                  "related share sharing sidebar social sponsor sponsored subscribe widget "
                  # Compound names count only as a whole: "share-price" and "with-sidebar" name content.
                  "ad-banner ad-container ad-slot ad-unit ad-wrapper author-social comment-form comment-list comments-area "
                  "comments-section cookie-banner cookie-bar cookie-consent cookie-notice footer-links footer-menu footer-nav "
                  "global-footer global-header global-nav header-menu header-nav left-sidebar main-footer main-header main-menu "
                  "main-nav main-navigation mobile-menu mobile-nav nav-bar nav-links nav-menu newsletter-form newsletter-signup "
                  "page-footer post-navigation primary-menu primary-nav related-articles related-content related-links related-posts "
                  "right-sidebar share-bar share-buttons share-links sidebar-left sidebar-right site-footer site-header site-nav "
                  "site-navigation social-icons social-links social-media social-share top-bar top-menu top-nav "
                  "widget-area".split())
# Below such a name an article is a reader's comment or a teaser.
SIDE = frozenset("comment comments comment-body comment-content comment-item comment-list comment-thread comments-area comments-list "
                 "comments-section commentlist disqus recommended related related-articles related-content related-links related-posts "
                 "replies reply teaser teasers".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
MODULUS, FACTOR = (1 << 61) - 1, 1_000_003


@dataclass
class Element:
    tag: str
    start: int          # first piece below it
    chrome: bool        # says by tag or name that it isn't content
    firm: bool          # by its tag, so that it goes even with an article in it
    side: bool          # belongs to comments or teasers
    stop: int = -1
    has_article: bool = False


def parse(page: str) -> tuple[list[str | None], list[Element]]:
    """Text pieces in page order, None standing between blocks, and the elements over them."""
    pieces: list[str | None] = []
    elements: list[Element] = []
    path: list[Element] = []
    open_tags: dict[str, int] = {}

    def close(upto: int) -> None:
        while len(path) > upto:
            last = path.pop()
            last.stop = len(pieces)
            open_tags[last.tag] -= 1

    at = 0
    while m := MARKUP.search(page, at):
        if m.start() > at:
            pieces.append(html.unescape(page[at:m.start()]))
        at = m.end()
        if m[0] == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            pieces.append(None)
        elif tag == "br":
            pieces.append(" ")
        if m[1] or m[4]:
            if open_tags.get(tag):
                close(max(i for i, e in enumerate(path) if e.tag == tag))
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif tag not in VOID:
            if path and path[-1].tag == "p" and tag not in INLINE:
                close(len(path) - 1)
            names = {w for g in NAMED.findall(m[3] or m[6] or "") for w in "".join(g).lower().replace("_", "-").split()}
            in_article = bool(open_tags.get("article"))
            by_tag = tag in CHROME and not (tag == "header" and in_article)
            named = tag not in ("html", "body") and bool(names & (ROLES | SIDE))
            side = named and bool(names & SIDE) or bool(path) and path[-1].side
            path.append(Element(tag, len(pieces), by_tag or named, by_tag and tag != "form", side))
            elements.append(path[-1])
            open_tags[tag] = open_tags.get(tag, 0) + 1
            if tag == "main" or tag == "article" and not side:
                for e in reversed(path):
                    if e.has_article:
                        break
                    e.has_article, e.chrome = True, e.chrome and e.firm
            elif tag == "article":
                path[-1].chrome = True
    if at < len(page):
        pieces.append(html.unescape(page[at:]))
    close(0)
    _keep_content(pieces, elements)
    return pieces, elements


def _keep_content(pieces: list[str | None], elements: list[Element]) -> None:
    """Unmark what holds the content after all: the largest article, if a name marks every article, and
    forms around most of a page's text."""
    articles = [e for e in elements if e.tag == "article"]
    forms = [e for e in elements if e.tag == "form" and e.chrome and not e.side]
    if not forms and (not articles or any(not e.chrome for e in articles)):
        return
    sizes = [len("".join(p.split())) if p else 0 for p in pieces]
    if articles and all(e.side for e in articles):
        before = [0, *accumulate(sizes)]
        main = max(articles, key=lambda e: before[e.stop] - before[e.start])
        for e in elements:
            if e.start <= main.start and e.stop >= main.stop and not e.firm:
                e.chrome = False
    other = _cover(len(pieces), [e for e in elements if e.chrome and e.tag != "form"])
    before = [0, *accumulate(0 if o else size for size, o in zip(sizes, other))]
    for e in forms:
        if 2 * (before[e.stop] - before[e.start]) > before[-1]:
            e.chrome = False


def subtree_hashes(pieces: list[str | None], elements: list[Element]) -> list[int | None]:
    """Hash of each container's text and blocks; None for other elements and empty ones."""
    total, power, words = [0], [1], [0]
    for p in pieces:
        text = "" if p is None else " ".join(p.split())
        total.append((total[-1] * FACTOR + xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) + 1) % MODULUS)
        power.append(power[-1] * FACTOR % MODULUS)
        words.append(words[-1] + bool(text))
    return [(total[e.stop] - total[e.start] * power[e.stop - e.start]) % MODULUS
            if e.tag in CONTAINER and words[e.stop] > words[e.start] else None for e in elements]


def _cover(n: int, elements: list[Element]) -> list[int]:
    """How many of the elements stand over each of the ``n`` pieces."""
    edge = [0] * (n + 1)
    for e in elements:
        edge[e.start] += 1
        edge[e.stop] -= 1
    return list(accumulate(edge))


def _repeated(pieces: list[str | None], elements: list[Element], kept: list[Element], found: list[Element]) -> list[Element]:
    """The template elements ``found`` that can go.  If they hold most of the article (without a marked
    one: of the paragraphs), the page is a copy of others, and only those outside the article go."""
    n = len(pieces)
    article = _cover(n, kept or [e for e in elements if e.tag in PARAGRAPH])
    chrome, template = _cover(n, [e for e in elements if e.chrome]), _cover(n, found)
    sizes = [len("".join(p.split())) if p and a and not c else 0 for p, a, c in zip(pieces, article, chrome)]
    if 2 * sum(size for size, t in zip(sizes, template) if t) <= sum(sizes):
        return found
    before = [0, *accumulate(sizes)]
    return [e for e in found if before[e.stop] == before[e.start]]


def main_text(pieces: list[str | None], elements: list[Element], hashes: list[int | None], template: set[int]) -> str:
    """The blocks that remain, one a line, white space inside each made one space."""
    for region in ("article", "main", None):
        kept = [e for e in elements if e.tag == region and not e.chrome]
        if kept:
            break
    found = [e for e, h in zip(elements, hashes) if h in template and not e.chrome] if template else []
    deleted = _cover(len(pieces), [e for e in elements if e.chrome] + (_repeated(pieces, elements, kept, found) if found else []))
    within = _cover(len(pieces), kept)
    blocks = [[]]
    for i, piece in enumerate(pieces):
        if piece is None:
            blocks.append([])
        elif not deleted[i] and (within[i] or not kept):
            blocks[-1].append(piece)
    lines = (" ".join("".join(b).split()) for b in blocks if b)
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, min_pages: int = MIN_PAGES, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html", min_share: float = MIN_SHARE) -> DataFrame:
    """``page_id, url, text`` for every page; a subtree on ``min_pages`` or more pages of a host, and at
    least ``min_share`` of them, is template.

    NULL and empty pages have the text "".  Pages without a URL count as one host.  Repeated rows
    are kept and count as one page; rows without an id keep what only counting could delete.
    Other columns are not read."""
    rows = source_columns(pages, F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                          F.coalesce(F.col(html_col), F.lit("")).alias("html"))

    def subtrees(ids: list, urls: list, texts: list) -> dict:
        return {"page_id": ids, "url": urls, "subtrees": [
            [WHOLE_PAGE, *sorted({h for h in subtree_hashes(*parse(t)) if h is not None})] for t in texts]}

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    seen = stored(map_columns(rows.where("page_id is not null"), subtrees, "page_id long, url string, subtrees array<long>")
                  .select("page_id", host.alias("host"), F.explode("subtrees").alias("subtree")), "page-subtrees")
    counted = stored(seen.distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("pages"))
                     .where(F.col("pages") >= min_pages), "page-counts")
    hosts = counted.where(F.col("subtree") == WHOLE_PAGE).select("host", F.col("pages").alias("host_pages"))
    template = (counted.where(F.col("subtree") != WHOLE_PAGE).join(broadcast_if_small(hosts), "host")
                .where(F.col("pages") >= min_share * F.col("host_pages")).select("host", "subtree"))
    deleted = stored(seen.where(F.col("subtree") != WHOLE_PAGE).join(template, ["host", "subtree"]).groupBy(F.col("page_id").alias("page"))
                     .agg(F.collect_set("subtree").alias("template")), "page-templates")

    def text(ids: list, urls: list, texts: list, templates: list) -> dict:
        out = []
        for page, template in zip(texts, templates):
            pieces, elements = parse(page)
            out.append(main_text(pieces, elements, subtree_hashes(pieces, elements), set(template or ())))
        return {"page_id": ids, "url": urls, "text": out}

    joined = rows.join(broadcast_if_small(deleted), F.col("page_id") == F.col("page"), "left")
    return map_columns(joined.select("page_id", "url", "html", "template"), text, "page_id long, url string, text string")

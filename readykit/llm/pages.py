"""Main text of web pages, with the template of each site removed.

Every element's subtree is hashed.  Spark counts on how many different pages of a
host each subtree occurs; one that recurs on a good share of them is part of the
site's template and goes.  An article element is a hint: inside it the share must be
larger, and if the page's articles hold most of its text, nothing else belongs to it.
Elements that are never main text (menus, forms, scripts and the like) go by their
name, role or class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from string import ascii_letters

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.functions.lookup import join_lookup
from readykit.llm.common import text_batches
from readykit.session import cut_lineage

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
#: Elements whose text is never part of the article.
DROPPED = frozenset("""aside button canvas dialog datalist footer form head header iframe menu nav noscript object option
script select style svg template textarea title""".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Names of classes and ids that mark menus, notices, adverts, sidebars and reader comments.
DROPPED_NAMES = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer header menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social
sponsor sponsored sponsors subscribe widget widgets""".split())
#: Words that say where or in what form something stands, not what it is.
FORM_NAMES = frozenset("""area bar block bottom box button buttons column container content first fixed form group icons inner item items last
left link links list main outer overlay panel placeholder post posts right row section slot small sticky text top unit wrap wrapper""".split())
#: A header named after one of these is the title of the text.
TITLED = frozenset("article blog content entry page post story".split())
ARTICLES = frozenset(("article", "main"))
#: An open element on the left ends where one on the right begins.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Different pages of a host on which a template's subtree occurs at least, whatever the host's size.
MIN_PAGES = 3
#: Share of a host's different pages on which a template's subtree occurs at least, outside and inside an article.
OUTSIDE_SHARE, INSIDE_SHARE = 0.1, 0.5
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)"


def names_boilerplate(names: str) -> bool:
    """Whether a class or id says that its element is no main text.

    What a name means is its last word that is not about form: `share-price` is a price,
    `nav-links` a menu.  Headers of an article are part of it.
    """
    for name in names.lower().split():
        words = [w for w in re.split(r"[_-]+", name) if w and not w[0].isdigit()]
        while len(words) > 1 and words[-1] in FORM_NAMES:
            words.pop()
        if words and words[-1] in DROPPED_NAMES and not (words[-1] == "header" and TITLED.intersection(words)):
            return True
    return False


class _Element:
    __slots__ = ("tag", "dropped", "article", "digest", "number")

    def __init__(self, tag: str, dropped: bool, article: bool, number: int):
        self.tag, self.dropped, self.article, self.number = tag, dropped, article, number
        self.digest = xxhash.xxh64(tag)


class PageReader(HTMLParser):
    """Reads one page into blocks of text, each with the elements around it, and hashes of all subtrees."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        html = html or ""
        tail = html.rfind("<")
        if tail >= 0 and ">" not in html[tail:] and html[tail + 1:tail + 2] in "/!?" + ascii_letters:
            html = html[:tail]  # a page cut off inside a tag
        self.open = [_Element("", False, False, 0)]
        self.hashes, self.blocky, self.article, self.parts = [0], [False], [False], []
        self.blocks: list[tuple[str, bool, list[int]]] = []
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self.end_element()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((text, self.open[-1].article, [e.number for e in self.open]))

    def end_element(self) -> None:
        if self.open[-1].tag in BLOCKS:
            self.end_block()
        element = self.open.pop()
        self.hashes[element.number] = element.digest.intdigest()
        self.open[-1].digest.update(element.digest.digest())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            # An inline element left open does not keep the block around it from ending.
            while True:
                depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag in BLOCKS), 0)
                if tag not in ENDS.get(self.open[depth].tag, ()):
                    break
                while len(self.open) > depth:
                    self.end_element()
            self.end_block()
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        up, named = self.open[-1], dict(attrs)
        article = tag in ARTICLES or named.get("role") == "main"
        by_tag = tag in DROPPED and not (tag == "header" and up.article)
        by_name = not article and tag not in ("html", "body") and (
            "hidden" in named or named.get("role") in DROPPED_ROLES
            or names_boilerplate(f"{named.get('class') or ''} {named.get('id') or ''}"))
        self.open.append(_Element(tag, up.dropped or by_tag or by_name, up.article or article, len(self.hashes)))
        self.hashes.append(0)
        self.blocky.append(tag in BLOCKS and tag not in ("html", "body") and not self.open[-1].dropped)
        self.article.append(self.open[-1].article)

    def handle_endtag(self, tag: str) -> None:
        if any(e.tag == tag for e in self.open[1:]):
            while self.open[-1].tag != tag:
                self.end_element()
            self.end_element()

    def handle_data(self, data: str) -> None:
        self.open[-1].digest.update(data.strip())
        if not self.open[-1].dropped:
            self.parts.append(data)

    def subtrees(self) -> list[int]:
        """Hashes (as signed longs) of the block elements that can hold main text."""
        found = {h for h, blocky in zip(self.hashes, self.blocky) if blocky}
        return np.array(sorted(found), np.uint64).view(np.int64).tolist()

    def text_hash(self) -> int:
        """The same for pages that differ only in what is never main text."""
        return xxhash.xxh64_intdigest("\n".join(text for text, _, _ in self.blocks)) - (1 << 63)

    def main_text(self, template: frozenset[int], common: frozenset[int]) -> str:
        """The blocks outside the template's subtrees; `common` are those that count as template inside an article too."""
        hashes = np.array(self.hashes, np.uint64).view(np.int64).tolist()
        kept = [
            (text, article) for text, article, around in self.blocks
            if not any(hashes[n] in (common if self.article[n] else template) for n in around if self.blocky[n])]
        inside = sum(len(text) for text, article in kept if article)
        if 2 * inside > sum(len(text) for text, _ in kept):
            kept = [k for k in kept if k[1]]
        return "\n\n".join(text for text, _ in kept)


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """The main text of every page.

    pages: page_id, url, html.  A subtree belongs to a host's template if it occurs
    on at least `min_pages` pages of it and on OUTSIDE_SHARE of all, or inside an
    article on INSIDE_SHARE; pages with the same text count once.  If article elements
hold more than half of what is left, the rest of the page goes.  Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line.  Returns one row per row of pages: page_id,
    url, text (empty if there is none, as for null html) and n_chars.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1))
    pages = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("place"))

    def hash_subtrees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames, "html"):
            read = [PageReader(h) for h in frame["html"]]
            yield frame.drop(columns="html").assign(copy=[r.text_hash() for r in read], subtrees=[r.subtrees() for r in read])

    stored = cut_lineage(
        pages.select("place", F.xxhash64(host).alias("host"), "html")
        .mapInPandas(hash_subtrees, "place long, host long, copy long, subtrees array<long>"))
    different = stored.groupBy("host", "copy").agg(F.min_by("subtrees", "place").alias("subtrees"))
    sizes = cut_lineage(stored.select("host", "copy").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages")))
    repeated = (
        different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree")
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages))
    recurring = cut_lineage(
        join_lookup(repeated, sizes, ["host"], "inner").where(F.col("n") >= OUTSIDE_SHARE * F.col("pages"))
        .select("host", "subtree", (F.col("n") >= INSIDE_SHARE * F.col("pages")).alias("common")))
    deleted = (
        join_lookup(stored.select("place", "host", F.explode("subtrees").alias("subtree")), recurring, ["host", "subtree"], "inner")
        .groupBy("place").agg(F.collect_set("subtree").alias("template"), F.collect_set(F.when(F.col("common"), F.col("subtree"))).alias("common")))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames, "html"):
            found = [[frozenset(t if t is not None else ()) for t in frame[c]] for c in ("template", "common")]
            texts = [PageReader(h).main_text(t, c) for h, t, c in zip(frame["html"], *found)]
            yield pd.DataFrame({"page_id": frame["page_id"].to_numpy(), "url": frame["url"].to_numpy(), "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.join(deleted, "place", "left").select("page_id", "url", "html", "template", "common").mapInPandas(
        read, "page_id long, url string, text string, n_chars long")

"""The main text of web pages: the article without menus, notices, adverts, forms or reader comments.

Parts that markup gives away as something else are left out of every page: navigation, footers, forms, and elements
whose class or id says so. What remains still holds unmarked headers and notices. These repeat from page to page. So
pages are sorted by address, each is compared with the nearest page of its host, the lines of the two are aligned by
their longest common subsequence, and shared lines are deleted.

Neighbouring articles often quote the same passage. So a check follows: a shared line stays if it lies in what this
page or its neighbour marks as its article. Lines are compared by their 64-bit hashes, so texts stay where they are.

Defined results: a null page is empty and has an empty text; a null address belongs to the empty host; pages with
the same lines count as one page when neighbours are sought, so copies don't delete each other; the only page of a
host keeps all its lines; every row gives one row, also repeated ones; pages of any length are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.storage import fresh_key, write_once
from parcelworks.llm.url_templates import host_and_path
from parcelworks.operators.ranking import global_positions

# elements that never hold article text
LEFT_OUT = set(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg template textarea title video".split()
)
# words in a class or id, and roles, that mark such elements
LEFT_OUT_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies dialog disclaimer footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager"
    " pagination popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub"
    " sup time tt u var wbr br".split()
)
WITHOUT_END = set("area base br col embed hr img input link meta param source track wbr".split())
# elements that the start of another ends
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# prefixes that say what an element is next to, not what it is
BESIDE = ("has-", "no-", "with-", "without-")
PAGE_HEADERS = {"header", "site-header", "page-header", "top-header", "topbar"}
COMMENTS = {"comment", "comments", "replies", "reply"}
ARTICLE, MAIN, ANYWHERE = 2, 1, 0


def left_out_by_name(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether role, class or id mark an element as something else than content."""
    names = " ".join(attributes.get(a) or "" for a in ("class", "id", "role")).lower().split()
    if not names or tag in ("html", "body"):
        return False
    words = {word for name in names if not name.startswith(BESIDE) for word in re.split("[^a-z]+", name)}
    if tag in ("article", "main"):
        return not COMMENTS.isdisjoint(words)
    return not LEFT_OUT_WORDS.isdisjoint(words) or (not in_article and not PAGE_HEADERS.isdisjoint(names))


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with the part of the page that each lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int | None]] = []  # element and part; no part if it is left out
        self.found: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.text_part: int = ANYWHERE

    def part(self) -> int | None:
        return self.open[-1][1] if self.open else ANYWHERE

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((self.text_part, text))
        self.text.clear()

    def part_within(self, tag: str, attributes: dict[str, str | None]) -> int | None:
        part = self.part()
        hidden = "hidden" in attributes or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()
        if part is None or tag in LEFT_OUT or hidden or left_out_by_name(tag, attributes, part == ARTICLE):
            return None
        if tag == "article":
            return None if part == ARTICLE else ARTICLE  # articles within an article are reader comments
        if tag == "header" and part != ARTICLE:
            return None
        return max(part, MAIN) if tag == "main" or attributes.get("role") == "main" else part

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            ended = ENDED_BY.get(tag, set()) | {"p"}
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ended:
                    del self.open[i:]
                elif self.open[i][0] not in INLINE:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag not in WITHOUT_END:
            self.open.append((tag, self.part_within(tag, dict(attrs))))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        part = self.part()
        if part is not None:
            self.text_part = part if not self.text else self.text_part
            self.text.append(data)


def text_blocks(page: str) -> tuple[bool, list[str], list[str], list[str]]:
    """Whether the page marks its article, the blocks of the best marked part that has any, and those before and after it."""
    reader = _Blocks()
    reader.feed(page)
    reader.close()
    reader.end_block()
    best = max((part for part, _ in reader.found), default=ANYWHERE)
    first = next((i for i, (part, _) in enumerate(reader.found) if part == best), 0)
    around = [[text for part, text in found if part != best] for found in (reader.found[:first], reader.found[first:])]
    return best == ARTICLE, [text for part, text in reader.found if part == best], *around


def _prefix_lengths(a: Sequence, b: Sequence) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each prefix of ``b``, with a bit for every place in ``b``."""
    places: dict = {}
    for i, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(b)) - 1
    rest = full
    for line in a:
        met = rest & places.get(line, 0)
        rest = (rest + met | rest - met) & full
    bits = np.unpackbits(np.frombuffer(rest.to_bytes(len(b) // 8 + 1, "little"), dtype=np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def shared_lines(a: Sequence, b: Sequence) -> list[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``, found by halving ``a``."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    head, a, b = list(range(start)), a[start:], b[start:]
    if not a or not b:
        return head
    if len(a) == 1:
        return head + [start] * (a[0] in b)
    half = len(a) // 2
    cut = int(np.argmax(_prefix_lengths(a[:half], b) + _prefix_lengths(a[half:][::-1], b[::-1])[::-1]))
    return head + [start + i for i in shared_lines(a[:half], b[:cut])] + [start + half + i for i in shared_lines(a[half:], b[cut:])]


def read_blocks(pages: Column) -> Column:
    """``text_blocks`` of every page: ``marked``, ``blocks``, ``before`` and ``after``."""
    names = ("marked", "blocks", "before", "after")
    kind = pa.struct([("marked", pa.bool_()), *[(name, pa.list_(pa.string())) for name in names[1:]]])

    @F.arrow_udf("struct<marked boolean, blocks array<string>, before array<string>, after array<string>>")
    def read(pages: pa.Array) -> pa.Array:
        return pa.array([dict(zip(names, text_blocks(page.as_py() or ""))) for page in pages], kind)

    return read(pages)


def repeated_lines(lines: Column, marked: Column, nearest: Column, nearest_article: Column) -> Column:
    """Places in ``lines`` of those shared with the nearest page, but for lines that either page marks as its article."""

    @F.arrow_udf("array<int>")
    def repeated(lines: pa.Array, marked: pa.Array, nearest: pa.Array, article: pa.Array) -> pa.Array:
        gone = []
        for a, is_article, b, kept in zip(lines.to_pylist(), marked.to_pylist(), nearest.to_pylist(), article.to_pylist()):
            shared = shared_lines(a, b)
            gone.append([] if is_article else [i for i in shared if a[i] not in kept])
        return pa.array(gone, pa.list_(pa.int32()))

    return repeated(lines, marked, nearest, nearest_article)


def _common_levels(a: Column, b: Column) -> Column:
    """How many levels two paths share from the top."""
    same = F.zip_with(F.split(a, "/"), F.split(b, "/"), lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size(same).cast("long"))


def lines_to_delete(pages: DataFrame) -> DataFrame:
    """``host``, ``digest`` and ``gone``, the places of the lines to delete, of each distinct page that has any.

    ``pages`` has ``host``, ``path``, ``digest``, ``marked`` and the hashed ``lines``, ``before`` and ``after``.
    Distinct pages are numbered in the order of their addresses, so the nearest one has the number before or after,
    and a host with very many pages is spread over tasks like any other.
    """
    distinct = pages.groupBy("host", "digest", "marked").agg(F.min("path").alias("path"), F.max(F.struct("lines", "before", "after")).alias("page"))
    # copies of one page, of which some mark their article, are one page with an article
    distinct = distinct.groupBy("host", "digest").agg(F.min("path").alias("path"), F.max(F.struct("marked", "page")).alias("m"), F.min("marked").alias("marked"))
    distinct = distinct.select("host", "path", "digest", "marked", F.col("m.marked").alias("has_article"), "m.page.*")
    rows = write_once(global_positions(distinct, [F.col("host"), F.col("path"), F.col("digest")], "place"), "distinct-pages")
    near = None
    for step in (-1, 1):
        other = rows.select((F.col("place") - step).alias("place"), *[F.col(c).alias(f"near_{c}") for c in ("host", "path", "place")])
        pair = rows.join(other, "place").where("host = near_host").select(
            "place", F.struct(_common_levels(F.col("path"), F.col("near_path")).alias("levels"), (-F.col("near_place")).alias("order")).alias("near")
        )
        near = pair if near is None else near.unionByName(pair)
    nearest = near.groupBy("place").agg(F.max("near").alias("near")).select("place", (-F.col("near.order")).alias("near_place"))
    other = rows.select(
        F.col("place").alias("near_place"),
        F.concat("before", "lines", "after").alias("near_lines"),
        F.when(F.col("has_article"), F.col("lines")).otherwise(F.array().cast("array<bigint>")).alias("near_article"),
    )
    paired = rows.join(nearest, "place").join(other, "near_place")
    gone = repeated_lines(F.col("lines"), F.col("marked"), F.col("near_lines"), F.col("near_article"))
    return paired.select("host", "digest", gone.alias("gone")).where(F.size("gone") > 0)


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``id``, ``url``, ``text`` (blocks joined by line feeds) and ``n_chars`` of every page."""
    host, path = host_and_path(F.col(url_column))
    read = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), path.alias("path"), read_blocks(F.col(html_column)).alias("b"))
    hashed = {name: F.transform(f"b.{source}", lambda line: F.xxhash64(line)) for name, source in (("lines", "blocks"), ("before", "before"), ("after", "after"))}
    read = read.select("id", "url", "host", "path", "b.marked", "b.blocks", *[column.alias(name) for name, column in hashed.items()])
    read = write_once(read.withColumn("digest", F.sha2(F.to_json("blocks"), 256)), "page-blocks")
    # stored first: if few pages lose lines, the texts of all others need not be moved for the join
    gone = write_once(lines_to_delete(read.drop("id", "url", "blocks")), "repeated-lines")
    gone = gone.select(fresh_key(F.col("digest")).alias("_digest"), F.col("host").alias("_host"), "gone")
    found = read.join(gone, (fresh_key(F.col("digest")) == F.col("_digest")) & (F.col("host") == F.col("_host")) & ~F.col("marked"), "left")
    own = F.filter("blocks", lambda line, i: ~F.array_contains("gone", i))
    text = F.array_join(F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(own), "\n")
    return found.select("id", "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars"))

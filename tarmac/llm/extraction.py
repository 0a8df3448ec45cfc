"""Main text of web pages: what a page doesn't share with the nearest pages of its host."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import ROW_BITS, stage, stage_rows

#: Elements that never hold article text.
DROPPED = frozenset("""nav footer aside form script style noscript template head title button select
    textarea iframe svg object canvas menu dialog""".split())
#: Words in an element's class, id or role that mark it as no part of the article.
MARKS = frozenset("""ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice
    newsletter subscribe sidebar menu navbar navigation breadcrumb breadcrumbs header footer comment comments
    share social related popup modal""".split())
#: What makes a class name speak of the page or of the article's own head: has-sidebar, article-header.
STATES = frozenset("has with no without is show hide".split())
OWN_HEADS = frozenset("article entry post story".split())
#: Elements that hold text of their own: only a whole class name marks them, as a share-price is no share button.
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th span em strong blockquote figcaption".split())
#: Elements that begin a new line of text.
BLOCKS = frozenset("""p div article main section h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote
    pre hr figure figcaption address header footer nav aside form body""".split())
ARTICLE = frozenset(("article", "main"))
CONTAINERS = frozenset(("div", "section", "td", "ul", "ol", "body"))
#: On how many pages a line inside the article must stand to be part of a template.
LEAST_PAGES = 3
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class LineParser(HTMLParser):
    """Collects a page's text lines, and for each the number of the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, int]] = [("body", 0)]
        self.count = 0
        self.skipped, self.depth = "", 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        # An aside may hold teasers, which are articles too.
        if self.skipped and (tag == "main" or tag == "article" and self.skipped not in ("aside", "article")
                             or self.skipped == "p" and tag in BLOCKS):
            self.skipped = ""  # the skipped element was never closed
        if self.skipped:
            self.depth += tag == self.skipped
            return
        if tag in BLOCKS:
            self.end_line()
        inside = any(name in ARTICLE for name, _ in self.open)
        if tag not in VOID and tag not in ("html", "body") and (
                tag in DROPPED or tag == "header" and not inside or tag != "main" and marked(tag, attrs)):
            self.skipped, self.depth = tag, 1
        elif tag in ARTICLE or tag in CONTAINERS and not inside:
            self.count += 1
            self.open.append((tag, self.count))
        elif tag == "br":
            self.text.append(" ")

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if self.depth == 0:
                self.skipped = ""
            return
        if tag in BLOCKS:
            self.end_line()
        if tag in (names := [name for name, _ in self.open[1:]]):
            del self.open[len(names) - names[::-1].index(tag):]

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)

    def end_line(self) -> None:
        """Close the line at hand, with each run of white space as one space."""
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self.open[-1][1]))
        self.text = []


def marked(tag: str, attrs: list) -> bool:
    """Whether a class, id or role says that the element isn't article text."""
    for key, value in attrs:
        for name in (value or "").lower().split() if key in ("class", "id", "role") else ():
            words = name.replace("-", " ").replace("_", " ").split()
            found = MARKS.intersection(words)
            if found == {"header"} and not OWN_HEADS.isdisjoint(words):
                continue
            if found and words[0] not in STATES and (tag not in TEXTS or name in MARKS):
                return True
    return False


def page_lines(html: str | None) -> tuple[list[str], list[bool]]:
    """A page's text lines, and whether each lies in the element that holds most of the text."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    sizes: Counter = Counter()
    for line, holder in parser.lines:
        sizes[holder] += len(line)
    most = max(sizes, key=lambda k: (sizes[k], -k), default=0)
    return [line for line, _ in parser.lines], [holder == most for _, holder in parser.lines]


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    The nth copy of a repeated line only matches the nth copy there, which leaves
    one partner for each line and an increasing run of partners to find.
    """
    def numbered(lines: list[int]) -> list[tuple[int, int]]:
        seen: Counter = Counter()
        return [(line, seen.update((line,)) or seen[line]) for line in lines]

    places = {line: k for k, line in enumerate(numbered(other))}
    ends, last, before = [], [], {}
    for k, line in enumerate(numbered(own)):
        if (place := places.get(line)) is not None:
            size = bisect_left(ends, place)
            ends[size:size + 1] = [place]
            last[size:size + 1] = [k]
            before[k] = last[size - 1] if size else None
    found, k = set(), last[-1] if last else None
    while k is not None:
        found.add(k)
        k = before[k]
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url and text.

    Elements that are no article text by their kind or class go first. The lines
    that are left are aligned with those of the nearest pages before and after in
    URL order within the host that are no copies, and shared lines go as part of
    the site's template. In the element that holds most of a page's text, a line
    must be shared with both and be one of the host's ``common_lines``, as articles
    may have a sentence in common. Pages with the same longest line are copies, and
    so are those that share more than half of their text.

    ``pages`` has page_id, url and html. A null or empty html gives an empty text,
    and a page with no host, or alone on it, has no neighbours. Repeated rows are
    compared once and all kept.
    """
    pages = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(h.as_py()) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page"], batch["url"], pa.array([[
                xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) >> 1 for line in lines]
                for lines, _ in found], pa.list_(pa.int64())), pa.array([[
                    k for k, own in enumerate(main) if not own] for _, main in found],
                    pa.list_(pa.int64())), pa.array([[len(line) for line in lines] for lines, _ in found],
                                                    pa.list_(pa.int64()))], ["page", "url", "lines", "outside", "sizes"])

    parsed = stage(pages.select("page", "url", "html").mapInArrow(
        parse, "page long, url string, lines array<long>, outside array<long>, sizes array<long>")).dropDuplicates(["page"])
    place = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)([^?#]*)"
    placed = parsed.select(
        "page", "lines", "outside", "sizes", F.lower(F.regexp_extract("url", place, 1)).alias("host"),
        F.regexp_extract("url", place, 2).alias("path")).where("host != ''")
    order = ["host", "path", "page"]
    ordered = stage_rows(placed.repartitionByRange(*order).sortWithinPartitions(*order))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("page", "lines", "outside", "sizes", "common", "previous", "next"))
            found = []
            for page, lines, outside, sizes, common, *others in zip(*columns):
                shared = [shared_lines(lines, other) for other in others if other is not None]
                common = set(common or ())
                everywhere = {k for k in set.intersection(*shared) if lines[k] in common} if shared else set()
                if any(2 * sum(sizes[k] for k in places) > sum(sizes) for places in shared):
                    everywhere = set()
                if drop := sorted(everywhere | set().union(*shared).intersection(outside)):
                    found.append({"page": page, "template": drop})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                ("page", pa.int64()), ("template", pa.list_(pa.int64()))]))

    template = stage(neighbours(ordered).join(common_lines(ordered), "host", "left").select(
        "page", "lines", "outside", "sizes", "common", "previous", "next").mapInArrow(
            compare, "page long, template array<long>"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, drop in zip(batch["html"], batch["template"].to_pylist()):
                drop = set(drop or ())
                texts.append("\n\n".join(
                    line for k, line in enumerate(page_lines(html.as_py())[0]) if k not in drop))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.join(template, "page", "left").select(
        F.col("page_id").cast("long"), "url", "html", "template").mapInArrow(
            write, "page_id long, url string, text string")


def longest_line() -> Column:
    """The longest of ``lines`` by ``sizes``, which copies of a page share; null without lines."""
    return F.when(F.size("lines") > 0, F.element_at(
        "lines", F.array_position("sizes", F.array_max("sizes")).cast("int")))


def common_lines(pages: DataFrame) -> DataFrame:
    """For each host, ``common``: the lines on more than half of its pages, and on at least ``LEAST_PAGES``.

    Copies count as one page. A host has at most twice as many such lines as its
    pages have on average, so the lists stay short.
    """
    every = F.lit(-1).cast("long")  # stands on every page; hashes of lines aren't negative
    lines = pages.withColumn("longest", longest_line()).dropDuplicates(["host", "longest"]).select(
        "host", F.explode(F.array_distinct(F.concat(F.array(every), "lines"))).alias("line"))
    counts = stage(lines.groupBy("host", "line").count().where(F.col("count") >= LEAST_PAGES))
    sizes = counts.where("line = -1").select("host", F.col("count").alias("pages"))
    return stage(counts.where("line >= 0").join(sizes, "host").where("2 * count > pages").groupBy("host").agg(
        F.collect_list("line").alias("common")))


def neighbours(ordered: DataFrame) -> DataFrame:
    """Add the lines of the nearest pages before and after of the same host that have another longest line.

    ``ordered`` is a staged table in URL order. Each slice of it is a window of its
    own. Where a slice begins or ends with copies, the page beyond them is found
    among the first and last pages of all slices.
    """
    ordered = ordered.withColumns({
        "slice": F.shiftright("row", ROW_BITS),
        "own": F.struct("host", longest_line().alias("longest"), "lines")})
    found = beyond_copies(ordered, "row", "slice")
    first, last = (f(F.struct("own", "previous", "next"), "row") for f in (F.min_by, F.max_by))
    ends = found.groupBy("slice").agg(first.alias("first"), last.alias("last"))
    ends = ends.select("slice", F.posexplode(F.array(
        "first.own", "first.next", "last.previous", "last.own")).alias("at", "own")).where("own is not null")
    ends = beyond_copies(ends.withColumn("place", F.col("slice") * 4 + F.col("at")), "place")
    ends = ends.groupBy("slice").agg(F.min_by(F.struct("previous"), "place").alias("left"),
                                     F.max_by(F.struct("next"), "place").alias("right"))
    found = found.join(ends, "slice").withColumns({
        "previous": F.coalesce("previous", "left.previous"), "next": F.coalesce("next", "right.next")})
    return found.withColumns({
        name: F.when(F.col(f"{name}.host") == F.col("host"), F.col(f"{name}.lines")) for name in ("previous", "next")})


def beyond_copies(pages: DataFrame, order: str, *by: str) -> DataFrame:
    """Add ``previous`` and ``next``: the nearest ``own`` on each side with another host or longest line."""
    for name, way in (("previous", F.asc(order)), ("next", F.desc(order))):
        rows = Window.partitionBy(*by).orderBy(way)
        other = F.lag("own").over(rows)
        same = other["host"].eqNullSafe(F.col("own.host")) & other["longest"].eqNullSafe(F.col("own.longest"))
        pages = pages.withColumn(name, F.when(~same, other)).withColumn(name, F.last(name, ignorenulls=True).over(rows))
    return pages

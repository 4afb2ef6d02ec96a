"""The main text of web pages, with what pages of a host share taken out.

A page is read as a row of text lines, one per block element.  Lines in elements that hold
no article text (navigation, forms, adverts, comments and so on) go at once.  The rest is
compared with the page of the same host whose URL path is nearest: both lines are aligned
by their longest common subsequence, and shared lines are template text and deleted.  Pages
of a host with equal lines are copies: one stands for all.

Every page is compared.  The result is then checked against the page's own marks: where it
marks its article, shared lines inside it are put back, since two articles may well share a
sentence, and lines outside it go.  An element that is marked as an article but holds little
of the page's text, with and without template text, is a teaser and marks nothing.  Null pages
have no text; a page without a URL is compared with others without one.

Only hashes of the lines are compared and shuffled, not the texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.llm.staging import stage

SKIPPED = {"script", "style", "noscript", "template", "head", "nav", "footer", "aside", "form", "button", "select",
           "iframe", "object", "svg", "canvas", "dialog", "menu", "header"}
ARTICLE = {"article", "main"}
BLOCKS = {"address", "article", "blockquote", "body", "br", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li", "main", "ol", "p", "pre", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | SKIPPED
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in class, id or role that name a part other than the article.
OTHER_PARTS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
               "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "notices", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social",
               "sponsor", "sponsored", "subscribe", "toolbar"}
COMMENTS = {"comment", "comments", "disqus"}
# Elements that may also wrap a whole page or hold an article's own title.
WRAPPERS = {"form", "header"}
# Elements whose end tag may be missing, with the tags that end them, and elements they don't reach out of.
CELL_ENDS = {"td", "th", "tr", "tbody", "tfoot"}
IMPLIED_END = {"p": BLOCKS - {"br", "body", "script", "style", "svg", "iframe", "canvas", "object", "select", "button", "noscript", "template"},
               "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": CELL_ENDS - {"td", "th"}, "td": CELL_ENDS, "th": CELL_ENDS}
SCOPES = {"table", "ol", "ul", "menu", "dl", "button", "object"}
# An article holds at least this share of the page's text outside menus and the like, or of what no other page shares.
ARTICLE_SHARE = 0.25
KEPT, DOUBTFUL, GONE = range(3)


class PageLines(HTMLParser):
    """Collects ``(text, in article, doubtful)`` lines.

    Elements that never hold the article are left out.  Those that only a class name or a wrapper
    tag speaks against are doubtful, until an article begins inside them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, int, bool]] = []  # tag, state, in article

    def end_line(self) -> None:
        if self.text:
            if line := " ".join("".join(self.text).split()):
                _, state, article = self.open[-1] if self.open else ("", KEPT, False)
                self.lines.append((line, article, state == DOUBTFUL))
            self.text = []

    def close_implied(self, tag: str) -> None:
        """Close elements that ``tag`` ends although their end tag is missing."""
        for i in range(len(self.open) - 1, -1, -1):
            if tag in IMPLIED_END.get(self.open[i][0], ()):
                del self.open[i:]
            elif self.open[i][0] in SCOPES:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.close_implied(tag)
        if tag in VOID:
            return
        _, state, article = self.open[-1] if self.open else ("", KEPT, False)
        tokens = {token for name, value in attrs if name in ("class", "id", "role") and value for token in value.lower().split()}
        if tag in ARTICLE and state != GONE and not tokens & COMMENTS:
            state, article = KEPT, True
        elif state != GONE and tag not in ("html", "body"):
            words = {word for token in tokens for word in token.replace("_", " ").replace("-", " ").split()}
            if tag in SKIPPED - WRAPPERS or words & COMMENTS or any(name == "hidden" for name, _ in attrs):
                state = GONE
            elif words & OTHER_PARTS or (tag in WRAPPERS and not (article and tag == "header")):
                state = GONE if article else DOUBTFUL
        self.open.append((tag, state, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1] == GONE):
            self.text.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """``(text, in article)`` of the lines that may belong to a page's main text."""
    parser = PageLines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return [(text, article) for text, article, doubtful in parser.lines if not doubtful] or [line[:2] for line in parser.lines]


def shared_lines(own: list, other: list) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    places: dict[object, list[int]] = {}
    for j, line in enumerate(other):
        places.setdefault(line, []).append(j)
    # A common subsequence is a rising run of matching places; keep the lowest end for each length.
    ends: list[int] = []
    tails: list[tuple] = []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, tails[k - 1] if k else None)
            ends[k:k + 1], tails[k:k + 1] = [j], [link]
    found, link = set(), tails[-1] if tails else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def path_nearness(a: str, b: str) -> int:
    """Number of leading characters that two paths share."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def template_lines(own: dict, neighbours: list[dict]) -> list[int]:
    """Places of the lines that a page shares with the nearer neighbour of its host."""
    others = [n for n in neighbours if n and n["host"] == own["host"]]
    if not others:
        return []
    nearest = max(others, key=lambda n: path_nearness(n["path"], own["path"]))
    return sorted(shared_lines(own["lines"], nearest["lines"]))


COMPARED = "host string, path string, digest string, lines array<bigint>, edge boolean, shared array<int>"


def compared(rows: list[dict]) -> pa.RecordBatch:
    types = {"lines": pa.list_(pa.int64()), "edge": pa.bool_(), "shared": pa.list_(pa.int32())}
    names = ["host", "path", "digest", "lines", "edge", "shared"]
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], types.get(n, pa.string())) for n in names], names=names)


def shared_places(pages: DataFrame) -> DataFrame:
    """``(host, digest, shared)`` of different pages that share lines with their neighbours by host and path.

    Pages are sorted over all tasks, so a large host spreads over many.  A task leaves its
    first and last page open and hands them on with the pages beside them; these few are
    then compared in one task.
    """
    key = ["host", "path", "digest"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if before:
                    if shared := template_lines(current, [before, row]):
                        done.append({"host": current["host"], "digest": current["digest"], "shared": shared})
                elif current:
                    done += [{**current, "edge": True}, {**row, "edge": False}]
                before, current = current, row
            yield compared(done)
        if before:
            yield compared([{**before, "edge": False}, {**current, "edge": True}])
        elif current:
            yield compared([{**current, "edge": True}])

    def compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = current = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if current and current["edge"]:
                yield compared([{**current, "shared": template_lines(current, [before, row])}])
            before, current = current, row
        if current:
            yield compared([{**current, "shared": template_lines(current, [before])}])

    first = stage(pages.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(compare, COMPARED), "shared-lines")
    edges = (first.where("edge is not null").groupBy(*key).agg(F.first("lines").alias("lines"), F.max("edge").alias("edge"))
             .repartition(1).sortWithinPartitions(*key).mapInArrow(compare_edges, COMPARED))
    return first.where("edge is null").union(edges).where(F.size("shared") > 0).select("host", "digest", "shared")


def article_or_own(lines: Column, shared: Column) -> Column:
    """The lines of a page's marked article, or else those that it doesn't share."""
    def in_article(some: Column) -> Column:
        return F.filter(some, lambda line: line["article"])

    def size(some: Column) -> Column:
        return F.aggregate(some, F.lit(0).cast("bigint"), lambda total, line: total + F.length(line["text"]))

    def mostly_article(some: Column) -> Column:
        return (F.size(in_article(some)) > 0) & (size(in_article(some)) >= ARTICLE_SHARE * size(some))

    own = F.when(shared.isNull(), lines).otherwise(F.filter(lines, lambda line, place: ~F.array_contains(shared, place)))
    return F.when(mostly_article(lines) | mostly_article(own), in_article(lines)).otherwise(own)


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, url, text)`` of every page."""
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    parsed_schema = (f"page_id {source.schema['page_id'].dataType.simpleString()}, url string, "
                     "lines array<struct<text: string, article: boolean>>")
    line_type = pa.struct([("text", pa.string()), ("article", pa.bool_())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"text": line, "article": article} for line, article in page_lines(text or "")]
                     for text in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.list_(line_type))],
                                             names=["page_id", "url", "lines"])

    parsed = stage(source.mapInArrow(parse, parsed_schema).withColumns({
        "host": F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), address, 1)),
        "path": F.regexp_extract(F.coalesce("url", F.lit("")), address, 2),
        "digest": F.sha2(F.array_join("lines.text", "\n"), 256)}), "page-lines")
    hashes = F.transform("lines", lambda line: F.xxhash64(line["text"]))
    different = (parsed.where(F.size("lines") > 0).select("host", "path", "digest", hashes.alias("lines")).groupBy("host", "digest")
                 .agg(F.min("path").alias("path"), F.first("lines").alias("lines")))
    shared = stage(shared_places(different), "template-lines")
    return parsed.join(shared, ["host", "digest"], "left").select(
        "page_id", "url", F.array_join(article_or_own(F.col("lines"), F.col("shared"))["text"], " ").alias("text"))

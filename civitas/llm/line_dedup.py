"""Boilerplate lines of web sites: lines that too large a share of a site's pages repeat.

A menu entry or a footer is common on its own site only, so frequency is taken per host: the pages of a host
that hold a line, divided by all pages of the host.  Lines above a ratio are dropped from every page of the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import join_by_share, read_corpus, saved

# Markup whose content is no text, then the tags that begin or end a line of text.  As in browsers, what is never closed
# reaches to the end of the page, so broken pages take no longer than others.
_HIDDEN = r"<!--.*?(?:-->|\z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\z)"
_BREAKS = (
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav"
    r"|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*(?:>|\z)"
)
_TAG = r"<[a-zA-Z/!?][^>]*(?:>|\z)"
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and path; null where there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def html_lines(html: Column) -> Column:
    """Visible text lines of an HTML document, trimmed and without empty ones."""
    text = F.regexp_replace(html, rf"(?is){_HIDDEN}|{_BREAKS}", "\n")
    text = F.regexp_replace(text, _TAG, "")
    for entity, char in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def site_boilerplate(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Hashes of the boilerplate lines of each host, from columns ``host`` and ``lines``.

    Returns one row per host: its number of pages ``n`` and ``boilerplate``, null where it has none.  A page holds a line
    once, however often it repeats it.  Every listed line stands on more than ``max_ratio`` of the host's pages, so a
    host lists fewer lines than its pages have on average divided by the ratio, whatever its size.
    """
    sites = pages.where(F.col("host").isNotNull())
    # Row 0 counts the pages of the host; lines and pages are counted in one partly pre-aggregated pass.
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    marks = F.concat(F.array(F.lit(None).cast("long")), hashes)
    counts = sites.select("host", F.explode(marks).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    counts = saved(counts, "line-counts")  # used twice, but the markup is parsed for it once
    totals = counts.where(F.col("line").isNull()).select("host", "n")
    repeated = counts.where(F.col("line").isNotNull() & (F.col("n") >= min_pages))
    common = join_by_share(repeated, totals.withColumn("host_pages", F.col("n")), "host")
    lists = common.where(F.col("n") > max_ratio * F.col("host_pages")).groupBy("host").agg(F.collect_list("line").alias("boilerplate"))
    return saved(totals.join(lists, "host", "left"), "boilerplate")


def drop_boilerplate(pages: DataFrame, max_ratio: float = 0.3, min_pages: int = 2) -> DataFrame:
    """Text of every page without the lines that repeat across its site.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns one row per input row:
    ``page_id``, ``host``, ``n_lines``, ``n_dropped`` and ``text``, the kept lines joined by line breaks.  A line
    goes when more than ``max_ratio`` of the host's pages, and at least ``min_pages`` of them, hold it.

    A page without a host belongs to no site and keeps every line.  A page without HTML has no lines and an
    empty text.  Repeated rows count as pages of their own.
    """
    lines = F.coalesce(html_lines(F.col("html")), F.array().cast("array<string>"))
    raw = pages.select("page_id", url_host(F.col("url")).alias("host"), "html")
    found = site_boilerplate(raw.select("host", lines.alias("lines")), max_ratio, min_pages)
    # Pages of large sites stay where they are, and get their site's list sent.
    listed = join_by_share(raw, found, "host").unionByName(
        raw.where(F.col("host").isNull()).withColumn("boilerplate", F.lit(None).cast("array<long>"))
    )
    known = F.coalesce("boilerplate", F.array().cast("array<long>"))
    kept = F.filter("lines", lambda line: ~F.array_contains(known, F.xxhash64(line)))
    return (
        listed.withColumn("lines", lines)
        .withColumn("kept", kept)
        .select(
            "page_id",
            "host",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join("kept", "\n").alias("text"),
        )
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's text without its site's menus, footers and other repeated lines."""
    return drop_boilerplate(read_corpus(spark, data_dir, "pages"))

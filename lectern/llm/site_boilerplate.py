"""Line de-duplication within a site: lines that too many of its pages share.

For every host, the pages that hold a line are divided by the host's pages.  Lines
above a ratio are boilerplate: menus, notices and advertisements.  A page holds few
lines, so at most (lines per page / ratio) lines of a host can be above it, and
their hashes fit into one array per host, however many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import read_table, stored

RATIO, LEAST_PAGES = 0.2, 5
#: A host's pages are dealt into groups for the last join, each with its own copy of the host's array.
#: There are as many groups as keep any host's below GROUP_PAGES on average, and LEAST_GROUPS at least.
GROUP_PAGES, LEAST_GROUPS = 500, 32

_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_INLINE = r"(?i)</?(?:a|abbr|b|cite|code|em|i|q|s|small|span|strong|sub|sup|u)(?:\s[^>]*)?>"
_TAG = r"<[^>]*>"


def html_lines(html: Column) -> Column:
    """Visible text of a page, a line for each block of it; null gives no lines."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _HIDDEN, "\n"), _INLINE, ""), _TAG, "\n")
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    lines = F.transform(F.split(text, r"\n"), lambda line: F.trim(line))
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def drop_boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Pages without the lines that more than ``ratio`` of their host's pages hold.

    ``pages`` has page_id, host and lines (array of strings).  Returns one row per
    input row: ``page_id``, ``host``, ``n_lines``, ``n_dropped`` and ``text`` (the
    lines that stay).  Lines are compared as they are, and a line counts once per
    page.  Hosts of fewer than ``least_pages`` pages keep everything.

    A null host is a host of its own; null lines count as none.  Repeated rows count
    as pages of their own.  An empty table gives an empty result.
    """
    pages = pages.select("page_id", "host", F.coalesce("lines", F.array().cast("array<string>")).alias("lines"))
    totals = (pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
              .select(F.col("host").alias("of"), "pages"))
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    common = (pages.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count("*").alias("holders"))
              .join(totals, F.col("host").eqNullSafe(F.col("of")))
              .where(F.col("holders") > ratio * F.col("pages"))
              .groupBy("of").agg(F.collect_set("line").alias("common")))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line))))
    dealt = pages.withColumn("group", F.pmod(F.xxhash64("page_id"), F.lit(max(LEAST_GROUPS, pages.count() // GROUP_PAGES))))
    # Only groups that a host has pages in get a copy, so there are never more copies than pages.
    copies = (dealt.select("host", F.col("group").alias("part")).distinct().join(common, F.col("host").eqNullSafe(F.col("of")))
              .select("of", "part", "common"))
    return (dealt.join(copies, F.col("host").eqNullSafe(F.col("of")) & (F.col("group") == F.col("part")), "left")
            .withColumn("kept", kept)
            .select("page_id", "host", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"), F.array_join("kept", "\n").alias("text")))


def site_boilerplate_job(spark: SparkSession, root: str) -> DataFrame:
    """All web pages without the lines that their site repeats."""
    pages = read_table(spark, root, "pages")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))
    return drop_boilerplate(stored(pages.select("page_id", host.alias("host"), html_lines(F.col("html")).alias("lines")), "pages"))

"""Removal of site boilerplate: lines that a large share of one site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.session import checkpointed

#: Up to this many line hashes, eight bytes each, are sent to every task; beyond it the texts are joined by site.
BROADCAST_LINES = 1_000_000
#: On a small site a line on so many pages, and on more than this share of all, is boilerplate too.
SMALL_SITE_PAGES = 3
SMALL_SITE_RATIO = 0.5


def _code(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(pages: DataFrame, text: str, site: str, ratio: float, min_pages: int) -> DataFrame:
    """(site, lines): hashes of the lines on more than ``ratio`` of a site's pages and on ``min_pages`` at least.

    Sites too small for that have them too: lines on three pages or more and on over half of the site.
    A line counts once a page, without the blanks around it; blank lines never count. A site has at most
    1 / ``ratio`` times as many such lines as its pages have lines on average.
    """
    pages = pages.select(F.col(site).alias("site"), F.col(text).alias("text")).filter("site is not null")
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r")) != "")
    on_pages = (pages.select("site", F.explode(F.array_distinct(F.transform(lines, _code))).alias("line"))
                .groupBy("site", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min(min_pages, SMALL_SITE_PAGES)))
    totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    often = (F.col("n") >= min_pages) & (F.col("n") > ratio * F.col("total"))
    on_most = (F.col("n") >= SMALL_SITE_PAGES) & (F.col("n") > SMALL_SITE_RATIO * F.col("total"))
    return (on_pages.join(totals, "site").filter(often | on_most)
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", ratio: float = 0.05,
                     min_pages: int = 10) -> DataFrame:
    """The documents with boilerplate lines cut from ``text``, and the columns n_lines and n_dropped.

    Every row stays, even if no line is left (its text is then empty). A null text stays null and has no
    lines; rows with a null site belong to no site and keep all lines. Other columns are unchanged.
    """
    found = checkpointed(boilerplate_lines(docs, text, site, ratio, min_pages))
    if (found.agg(F.sum(F.size("lines"))).first()[0] or 0) <= BROADCAST_LINES:
        found = F.broadcast(found)
    known, rest = "__lines", "__rest"
    found = found.select(F.col("site").alias("__site"), F.col("lines").alias(known))
    split = F.split(text, "\n")
    kept = F.filter(split, lambda line: ~F.array_contains(known, _code(line)))
    return (docs.join(found, F.col(site) == F.col("__site"), "left")
            .withColumn(rest, F.when(F.col(known).isNull(), split).otherwise(kept))
            .withColumn("n_lines", F.when(F.col(text).isNull(), 0).otherwise(F.size(split)).cast("long"))
            .withColumn("n_dropped", F.when(F.col(known).isNull() | F.col(text).isNull(), 0).otherwise(F.size(split) - F.size(rest)).cast("long"))
            .withColumn(text, F.array_join(rest, "\n")).drop(known, rest, "__site"))

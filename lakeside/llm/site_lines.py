"""Drop lines that stand on many pages of one site: menus, notices and other boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeside.session import scratch_root

#: A line goes if over this share of its site's pages have it, and at least so many pages.
RATIO, MIN_PAGES = 0.1, 5
#: Up to so many frequent lines in all (8 bytes each) are sent to every task; more are joined by site.
MOST_SENT = 1_000_000


def _keys(text: Column) -> Column:
    """A hash for each line without outer white space; blank lines, which are never dropped, have none."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(
        F.trim(line, F.lit(" \t\r\x0b\f")) != "", F.xxhash64(F.trim(line, F.lit(" \t\r\x0b\f")))))


def boilerplate(pages: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Rows (``site``, ``drop``): the hashes of a site's frequent lines, from columns ``site`` and ``text``.

    Copies of a text within a site are one page: what was stored often is no boilerplate for that.
    The list is short whatever the site's size: a site has at most ``lines per page / ratio`` such lines.
    """
    pages = pages.select("site", F.xxhash64("text").alias("copy"),
                         F.array_distinct(_keys(F.col("text"))).alias("lines")).distinct()
    lines = pages.select("site", F.explode("lines").alias("line")).where("line IS NOT NULL")
    pages_with = lines.groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    return (pages_with.join(totals, "site").where(F.col("pages") > ratio * F.col("total"))
            .groupBy("site").agg(F.collect_list("line").alias("drop")))


def drop_boilerplate(docs: DataFrame, text_column: str = "text", site_column: str = "source",
                     ratio: float = RATIO, min_pages: int = MIN_PAGES, count_column: str | None = "n_dropped") -> DataFrame:
    """The documents with such lines taken out of their text; ``count_column``, if given, tells how many.

    All other columns and all documents stay, also one that loses all its lines, and repeated ones.
    Documents without a site count as one site. A null text stays null. An input column named like
    ``count_column`` is replaced.
    """
    scratch_root(docs.sparkSession)
    # Columns go by place, so that no name of the input can be taken for one used here.
    places = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    rows = docs.toDF(*places.values())
    text, site = F.col(places[text_column]), F.coalesce(F.col(places[site_column]).cast("string"), F.lit(""))
    frequent = boilerplate(rows.select(site.alias("site"), text.alias("text")), ratio, min_pages).checkpoint()
    if (frequent.agg(F.sum(F.size("drop"))).first()[0] or 0) <= MOST_SENT:
        frequent = F.broadcast(frequent)
    lines = F.arrays_zip(F.split(text, "\n").alias("line"), _keys(text).alias("key"))
    kept = F.when(F.arrays_overlap(_keys(text), "drop"), F.filter(
        lines, lambda x: ~F.coalesce(F.array_contains(F.col("drop"), x["key"]), F.lit(False)))["line"])
    joined = rows.join(frequent, site == F.col("site"), "left").withColumn("kept", kept)
    out = {name: F.col(place) for name, place in places.items()}
    out[text_column] = F.coalesce(F.array_join("kept", "\n"), text)
    if count_column:
        out[count_column] = F.coalesce(
            F.size(F.split(text, "\n")) - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0))
    return joined.select(*[column.alias(name) for name, column in out.items()])

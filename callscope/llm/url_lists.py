"""Checks captured pages against url lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.tables import keep


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turns dated list changes (list, pattern, listed, changed_at) into intervals: list, pattern, since, until.

    An entry is active from the change that lists it to the next change of the same pattern in the same list.
    `until` is null while it still is. Of changes at the same instant, a delisting comes last and so wins. Changes
    without a pattern or time are ignored.
    """
    history = Window.partitionBy("list", "pattern").orderBy("changed_at", F.col("listed").desc())
    return (entries.where("pattern IS NOT NULL AND changed_at IS NOT NULL").withColumn(
        "until", F.lead("changed_at").over(history)).where("listed AND (until IS NULL OR until > changed_at)")
        .select("list", F.lower("pattern").alias("pattern"), F.col("changed_at").alias("since"), "until"))


def parts_of(url: Column) -> Column:
    """The parts of a url from general to specific: its domain labels from the last on, a slash, and the path's steps.

    The scheme, the user, the port, the query and the fragment don't count, nor do case and repeated slashes.
    """
    bare = F.regexp_replace(F.lower(url), r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.substring_index(bare, "/", 1), ":[0-9]+$", "")
    steps = F.filter(F.split(F.regexp_replace(bare, "^[^/]*", ""), "/+"), lambda step: step != "")
    return F.concat(F.reverse(F.split(host, "[.]")), F.when(F.contains(bare, F.lit("/")), F.array(F.lit("/")))
                    .otherwise(F.array().cast("array<string>")), steps)


def leading_keys(parts: Column) -> Column:
    """A hash of the first part, of the first two, and so on, each made from the one before."""
    return F.aggregate(parts, F.array().cast("array<bigint>"), lambda keys, part: F.array_append(
        keys, F.xxhash64(F.try_element_at(keys, F.lit(-1)), part)))


def check_urls(captures: DataFrame, entries: DataFrame, id_column: str, url_column: str = "url",
               time_column: str = "fetched_at") -> DataFrame:
    """One row per capture id: blocked, and the longest pattern with its list that was active at the fetch time.

    A pattern covers every url whose parts begin with its own: a domain covers its subdomains and all their pages,
    and a host with a path covers all pages below it. Urls are looked at as far as the longest pattern reaches. An
    interval holds from its first instant up to, not including, its end. A null url or time matches nothing.
    Repeated ids give one row, which is blocked if any of them is. Other columns of `captures` are ignored.
    """
    intervals = validity_intervals(entries).withColumn("parts", parts_of(F.col("pattern")))
    intervals = keep(intervals.select("list", "pattern", "since", "until", F.size("parts").alias("size"), F.element_at(
        "parts", -1).alias("part"), F.element_at(leading_keys(F.col("parts")), -1).alias("key")), "intervals")
    reach = intervals.agg(F.max("size")).first()[0] or 0
    rows = captures.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                           F.col(time_column).alias("fetched_at"))
    # The slash lets patterns with a path and those without meet urls of either kind.
    bare = F.regexp_replace("url", "(?s)[?#].*$", "")
    parts = rows.select("id", "fetched_at", F.slice(parts_of(F.concat(bare, F.lit("/"))), 1, reach).alias("part"))
    keys = parts.withColumn("key", leading_keys(F.col("part"))).select(
        "id", "fetched_at", F.posexplode(F.arrays_zip("key", "part")).alias("at", "step")).select(
        "id", "fetched_at", (F.col("at") + 1).alias("size"), "step.key", "step.part")
    active = (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = keys.join(intervals, ["key", "size", "part"]).where(active).select(
        "id", F.struct(F.length("pattern").alias("size"), "pattern", "list").alias("entry"))
    rest = rows.select("id", F.lit(None).cast(found.schema["entry"].dataType).alias("entry"))
    return found.unionByName(rest).groupBy("id").agg(F.max("entry").alias("entry")).select(
        F.col("id").alias(id_column), F.col("entry").isNotNull().alias("blocked"), "entry.pattern", "entry.list")

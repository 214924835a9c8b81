"""Allow and block rules for URLs, applied by a sort-merge range join.

A rule is a host and the beginning of a path. With the host's labels reversed,
all hosts of a rule share a prefix, which is an interval in sort order. Intervals
of one path nest or lie apart, so a sweep over URLs and interval ends in sort
order always knows the innermost open rule: when a rule ends, the rule around it
is on top again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Least number of parts of the table that are swept on their own, and URLs in each of more parts. Each sees all rules.
SWEEPS = 200
SWEPT_AT_ONCE = 1_000_000


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def sort_key(path: Column, host: Column) -> Column:
    """A path's beginning, then the host from its last label on. Hosts have no ``/``, paths no ``#``."""
    return F.concat(path, F.lit("#"), F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def no_rule() -> Column:
    none = F.lit(None).cast("string")
    return F.struct(none.alias("rule"), none.alias("action")).alias("top")


def rule_events(rules: DataFrame) -> DataFrame:
    """Where the innermost rule changes: each rule's interval start and end.

    At its end the rule around it is on top: the one with the same path and the
    nearest domain above.
    """
    own = rules.select("path", "host", F.struct("rule", "action").alias("top"),
                       sort_key(F.col("path"), F.col("host")).alias("key"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    around = (
        own.select("key", "path", F.posexplode(domains).alias("steps", "host")).where("steps > 0")
        .join(own.select("path", "host", "top"), ["path", "host"])
        .groupBy("key").agg(F.min_by("top", "steps").alias("outer"))
    )
    starts = own.select("key", F.lit(1).alias("turn"), "top")
    ends = own.join(around, "key", "left").select(
        F.concat(F.expr("left(key, length(key) - 1)"), F.lit("0")).alias("key"),  # "0" follows "/"
        F.lit(0).alias("turn"), F.coalesce("outer", no_rule()).alias("top"))
    return starts.unionByName(ends)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that decides about each URL, and its verdict.

    ``rules`` has ``action``, ``host`` and ``path``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path; the longest fitting
    rule wins. If a rule is given twice with different actions, ``block`` wins.
    URLs that no rule fits, NULL ones and those without ``://`` get ``default``
    and a NULL rule. Each row is judged by itself, repeated page ids too; columns
    other than ``page_id`` and ``url`` are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.
    """
    rules = rules.groupBy("host", "path").agg(F.max("action").alias("action"))
    rules = rules.withColumn("rule", F.concat("host", "path"))
    lengths = rules.agg(F.sort_array(F.collect_set(F.length("path"))).alias("lengths"))  # one row, a few numbers
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    sweeps = max(SWEEPS, pages.count() // SWEPT_AT_ONCE)
    points = (
        urls.withColumn("row", F.monotonically_increasing_id())
        .withColumn("sweep", F.pmod(F.xxhash64("row"), F.lit(sweeps)))
        .join(F.broadcast(lengths))
        .withColumn("size", F.explode_outer(F.filter("lengths", lambda n: n <= F.length("path"))))
        .select("sweep", sort_key(F.expr("left(path, coalesce(size, 0))"), F.col("host")).alias("key"),
                F.lit(2).alias("turn"), no_rule(), "row", "page_id", "host", "path")
    )
    events = rule_events(rules).withColumn("sweep", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))))
    sweep = Window.partitionBy("sweep").orderBy("key", "turn")
    open_rule = F.last(F.when(F.col("turn") < 2, F.col("top")), ignorenulls=True).over(sweep)
    swept = points.unionByName(events, allowMissingColumns=True).withColumn("top", open_rule).where("turn = 2")
    length = F.coalesce(F.length("top.rule"), F.lit(-1))
    judged = swept.groupBy("sweep", "row").agg(
        F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"),
        F.max_by("top", length).alias("top"))
    return judged.select("page_id", "host", "path", F.col("top.rule").alias("rule"),
                         F.coalesce("top.action", F.lit(default)).alias("verdict"))

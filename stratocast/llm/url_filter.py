"""Judge page addresses by rules, and by the purity of path templates where no rule fits.

Addresses that a rule judges label the rest. Per host, path segments that vary from page
to page become wildcards, which turns paths into a tree of templates. Sibling branches
whose shares of blocked pages don't differ by a statistical test pool their counts, and
each share is smoothed towards that of the branch above. Templates without any
labelled page give no reason to block, so their pages are allowed.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.operators.sizing import cut_lineage


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and all paths that start alike."""

    verdict: str
    prefix: str  # host and path, such as "example.com/en/"


RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)

#: Pages' worth of trust in the branch above when a branch's own share is worked out.
SMOOTHING = 10.0

#: Pages of a template are blocked from this smoothed share on.
BLOCKED_SHARE = 0.5

#: Likelihood-ratio statistic from which two branches differ: chi-square, one degree, 5 %.
DIFFERENT = 3.84

#: Segments of a path that count one by one; what follows is one more segment.
SEGMENTS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://`` or for a null."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits as a struct of prefix and verdict, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r.prefix)):
        name, slash, rest = rule.prefix.partition("/")
        fits = (host == name) | host.endswith(f".{name}")
        found.append(F.when(fits & path.startswith(slash + rest), F.struct(F.lit(rule.prefix).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _segments(path: Column) -> Column:
    """Segments of a path with numbers as wildcards; the tail of a long path is one segment."""
    return F.transform(F.split(path, "/", SEGMENTS + 1), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))


def varying_segments(pages: DataFrame) -> DataFrame:
    """(host, varying): positions at which most of a host's pages have a segment of their own."""
    each = pages.groupBy("host", "path").count().select("host", "count", F.posexplode(_segments(F.col("path"))).alias("place", "segment"))
    values = each.groupBy("host", "place", "segment").agg(F.sum("count").alias("n"))
    places = values.groupBy("host", "place").agg(F.count("*").alias("different"), F.sum("n").alias("n")).where("different > 5 and 2 * different > n")
    return places.groupBy("host").agg(F.collect_set("place").alias("varying"))


def pool_alike(counts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pooled (blocked, pages) for each branch's own; ``counts`` are in order of their shares.

    The two neighbours that differ least are pooled first, until all that are left differ.
    """
    pools = dict(enumerate(counts))
    before, after = list(range(-1, len(counts) - 1)), list(range(1, len(counts) + 1))
    both = lambda i, j: (pools[i][0] + pools[j][0], pools[i][1] + pools[j][1])
    fit = lambda blocked, n: sum(k * math.log(k / n) for k in (blocked, n - blocked) if k)
    entry = lambda i, j: (2 * (fit(*pools[i]) + fit(*pools[j]) - fit(*both(i, j))), i, j, both(i, j))
    waiting = [entry(i, i + 1) for i in range(len(counts) - 1)]
    heapq.heapify(waiting)
    while waiting and waiting[0][0] < DIFFERENT:
        _, i, j, pooled = heapq.heappop(waiting)
        if i not in pools or j not in pools or both(i, j) != pooled:
            continue  # one of them has been pooled with another since
        pools[i] = pooled
        del pools[j]
        after[i] = after[j]
        if after[i] < len(counts):
            before[after[i]] = i
            heapq.heappush(waiting, entry(i, after[i]))
        if before[i] >= 0:
            heapq.heappush(waiting, entry(before[i], i))
    found: list[tuple[int, int]] = []
    for i in range(len(counts)):
        found.append(pools[i] if i in pools else found[-1])
    return found


def pooled_siblings(branches: DataFrame, parent: list[str]) -> DataFrame:
    """``branches`` with n and blocked pooled over the branches of the same parent that are alike.

    Branches with equal shares are summed first, so a parent's task gets each share once.
    """

    def pooled(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("own")
        found = pool_alike(list(zip(rows["blocked"].tolist(), rows["n"].tolist())))
        return rows.assign(blocked=[b for b, _ in found], n=[n for _, n in found])

    shares = branches.withColumn("own", F.col("blocked") / F.col("n"))
    equal = shares.groupBy(*parent, "own").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    pools = equal.groupBy(*parent).applyInPandas(pooled, equal.schema)
    return shares.drop("n", "blocked").join(pools, [*parent, "own"]).drop("own")


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """The pages with host, path, rule and verdict (``allow`` or ``block``) in a struct column ``judged``.

    The longest fitting rule decides. Otherwise the template tree does: global share of
    blocked pages, then the site (last two names of the host), the host, the first segment
    and the whole template, each pooled with siblings like it and smoothed towards the one
    before. A template without any labelled page is allowed and has no share. All rows and
    columns stay, but a column ``judged`` is replaced; a null address has no host.
    """
    host, path = host_and_path(F.col("page")[url])
    parsed = pages.select(F.struct("*").alias("page")).withColumn("judged", F.struct(host.alias("host"), path.alias("path"), fitting_rule(host, path, rules).alias("by_rule")))
    hosts = varying_segments(parsed.select("judged.host", "judged.path"))

    def template(rows: DataFrame) -> DataFrame:
        general = F.transform(_segments(F.col("path")), lambda s, i: F.when(F.array_contains(F.coalesce("varying", F.array().cast("array<int>")), i), "*").otherwise(s))
        rows = rows.join(hosts, "host", "left").withColumn("segments", general)
        return rows.withColumns({"site": F.substring_index("host", ".", -2), "branch": F.coalesce(F.get("segments", F.lit(1)), F.lit("")), "template": F.array_join("segments", "/")})

    paths = parsed.groupBy("judged.host", "judged.path", "judged.by_rule.verdict").agg(F.count("*").alias("pages"))
    pages_with = lambda condition: F.sum(F.when(condition, F.col("pages")).otherwise(0))
    counted = template(paths).groupBy("site", "host", "branch", "template").agg(
        pages_with(F.col("verdict").isNotNull()).alias("n"), pages_with(F.col("verdict") == "block").alias("blocked")
    )
    counted = cut_lineage(counted.where("n > 0"))
    blocked, n = counted.agg(F.sum("blocked"), F.sum("n")).first()
    tree = counted.select("site", "host", "branch", "template", F.lit((blocked or 0) / ((n or 0) + 1)).alias("share"))
    levels = ["site", "host", "branch", "template"]
    for depth in range(1, len(levels) + 1):
        own = counted.groupBy(levels[:depth]).agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        own = pooled_siblings(own, levels[: depth - 1])
        tree = tree.join(own, levels[:depth]).withColumn("share", (F.col("blocked") + SMOOTHING * F.col("share")) / (F.col("n") + SMOOTHING)).drop("n", "blocked")
    by_path = template(paths.select("host", "path").distinct()).join(tree, levels).select(F.col("host").alias("__host"), F.col("path").alias("__path"), "share")
    joined = parsed.join(by_path, (F.col("judged.host") == F.col("__host")) & (F.col("judged.path") == F.col("__path")), "left")
    verdict = F.coalesce("judged.by_rule.verdict", F.when(F.col("share") >= BLOCKED_SHARE, "block").otherwise("allow"))
    judged = F.struct("judged.host", "judged.path", "judged.by_rule.rule", verdict.alias("verdict"), by_path["share"].alias("share"))
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c != "judged"]
    return joined.select(*kept, judged.alias("judged"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict")

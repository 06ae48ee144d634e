"""Judge urls by listed rules and, where none fits, by path templates.

Every host has a tree of path templates: variable segments become wildcards and
branches whose labelled urls look like the rest of their parent merge into it.  A template is rejected when the smoothed share of
blocked urls among its labelled ones is high.  Labels are the listed rules'
verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.staging import staged


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start alike."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest
    ]
    return F.coalesce(*fits)


def path_segments(path: Column) -> Column:
    """All segments of a path, joined by ``/``, with those that vary by their form as ``*``.

    These have a digit, percent escapes or more than 30 characters.
    """
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.array_join(F.transform(segments, lambda s: F.when(s.rlike(r"[0-9%]|.{31}"), "*").otherwise(s)), "/")


def with_templates(paths: DataFrame, min_children: int = 20) -> DataFrame:
    """Add ``template``, an array, to rows (host, segments, pages).

    From the top of each host's tree down, the worded segments below one parent
    become ``*`` if there are at least ``min_children`` different ones and no
    fewer than the square root of their pages: names and titles grow in number
    with the pages, sections do not.
    """
    rows = paths.withColumn("template", F.split("segments", "/"))
    words = rows.select("host", F.posexplode("template").alias("level", "child")).where("child not in ('', '*')").distinct()
    crowded = words.groupBy("host", "level").count().where(F.col("count") >= min_children)
    for level in sorted(r.level for r in crowded.select("level").distinct().collect()):
        parent = F.array_join(F.slice("template", 1, level), "/")
        placed = rows.withColumn("parent", parent).withColumn("child", F.get("template", F.lit(level)))
        children = placed.where("child not in ('', '*')").groupBy("host", "parent", "child").agg(F.sum("pages").alias("pages"))
        varied = (
            children.groupBy("host", "parent")
            .agg(F.count("*").alias("n"), F.sum("pages").alias("n_pages"))
            .where((F.col("n") >= min_children) & (F.col("n") * F.col("n") >= F.col("n_pages")))
            .select("host", "parent", F.lit(True).alias("varied"))
        )
        before, after = F.slice("template", 1, level), F.slice("template", F.lit(level + 2), F.size("template"))
        starred = F.when(F.col("child") != "", F.concat(before, F.array(F.lit("*")), after))
        joined = placed.join(varied, ["host", "parent"], "left")
        rows = joined.withColumn("template", F.coalesce(F.when(F.col("varied"), starred), "template")).select(rows.columns)
        rows = staged(rows, "url-templates")
    return rows


def _share(chain: Column, smoothing: float, min_difference: float) -> Column:
    """Share of blocked urls at the end of a chain of (level, known, blocked) from the top down."""

    def step(above: Column, node: Column) -> Column:
        other = above.known - node.known
        gap = F.try_divide(node.blocked, node.known) - F.try_divide(above.blocked - node.blocked, other)
        spread = F.try_divide(F.lit(1), node.known) + F.try_divide(F.lit(1), other)
        differs = F.abs(gap) >= min_difference * F.sqrt(above.share * (1 - above.share) * spread)
        smoothed = (node.blocked + smoothing * above.share) / (node.known + smoothing)
        share = F.when(above.known.isNull() | differs, smoothed).otherwise(above.share)
        return F.struct(share.alias("share"), node.known.alias("known"), node.blocked.alias("blocked"))

    none = F.lit(None).cast("long")
    top = F.struct(F.lit(0.5).alias("share"), none.alias("known"), none.alias("blocked"))
    return F.aggregate(F.array_sort(chain), top, step, lambda end: end.share)


def template_verdicts(
    branches: DataFrame, min_purity: float = 0.8, smoothing: float = 10.0, min_difference: float = 2.0
) -> DataFrame:
    """Which templates to reject, from rows (host, template, known, blocked).

    A branch without labels, or one that differs from the rest of its parent by
    less than ``min_difference`` standard errors, takes its parent's share of
    blocked urls.  Other shares are smoothed towards the parent's and the host's
    towards a half.  A host without any label follows the tree of all hosts.
    """
    sums = [F.sum("known").alias("known"), F.sum("blocked").alias("blocked")]
    levels = branches.withColumn("level", F.explode(F.sequence(F.lit(0), F.size("template"))))
    levels = levels.withColumn("node", F.array_join(F.slice("template", F.lit(1), F.col("level")), "/"))
    nodes = staged(levels.groupBy("host", "level", "node").agg(*sums), "url-nodes")
    labelled = nodes.where("level = 0 and known > 0").select("host")
    places = levels.select("host", "template", "level", "node")
    own = places.join(labelled, "host", "left_semi").join(nodes, ["host", "level", "node"])
    everywhere = nodes.where("level > 0").groupBy("level", "node").agg(*sums)
    like = places.join(labelled, "host", "left_anti").join(everywhere, ["level", "node"])
    chain = F.collect_list(F.struct("level", "known", "blocked")).alias("chain")
    chains = own.unionByName(like).groupBy("host", "template").agg(chain)
    return chains.select("host", "template", (_share(F.col("chain"), smoothing, min_difference) >= min_purity).alias("rejected"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and template of every page.

    A null url or one without ``://`` has an empty host and path, is judged
    like any other host, and so is allowed unless urls like it are blocked.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "segments", path_segments(F.col("path"))
    )
    label = F.col("listed.verdict")
    counts = [F.count("*").alias("pages"), F.count(label).alias("known"), F.count(F.when(label == "block", 1)).alias("blocked")]
    paths = with_templates(staged(urls.groupBy("host", "segments").agg(*counts), "url-paths"))
    branches = paths.groupBy("host", "template").agg(F.sum("known").alias("known"), F.sum("blocked").alias("blocked"))
    verdicts = paths.select("host", "segments", "template").join(template_verdicts(branches), ["host", "template"])
    named = verdicts.select("host", "segments", F.array_join("template", "/").alias("template"), "rejected")
    learned = F.when(F.col("rejected"), "block").otherwise("allow")
    return urls.join(staged(named, "url-verdicts"), ["host", "segments"], "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce(F.col("listed.verdict"), learned).alias("verdict"), "template",
    )

"""URL filtering with a tree of path templates per host.

Pages of one kind share a path template, such as ``/en/*``.  Digits are wildcards
from the start; a path segment that takes many rare values under its parent becomes
one too.  Branches of a host (first path segments) count as one kind when the templates
below them, and their pages, are spread alike; so a branch that no rule covers is tied to
branches that rules label.  Labels are pooled over alike branches, and every page that no
rule covers is judged by the smoothed share of blocked pages in its template and branch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path prefix, verdict); a rule covers its host and all subdomains.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_extract(url, "(?s)^.*?://(.*)$", 1)), F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _UPPER.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that covers ``host`` and ``path``; null without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, start, outcome in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(start))
        name, verdict = F.when(fits, host + start).otherwise(name), F.when(fits, outcome).otherwise(verdict)
    return name, verdict


def _templates(shapes: DataFrame, most_values: int) -> DataFrame:
    """Add ``template``: the shape with its rare segments under crowded parents as wildcards."""
    segments = shapes.select("host", "shape", "n", F.posexplode(F.split("shape", "/")).alias("depth", "segment"))
    segments = segments.withColumn("parent", F.expr("substring_index(shape, '/', depth)"))
    values = segments.groupBy("host", "parent", "segment").agg(F.sum("n").alias("n"))
    parents = values.groupBy("host", "parent").agg(F.count("*").alias("n_values"), F.sum("n").alias("total"))
    crowded = parents.where(F.col("n_values") > most_values)
    rare = (values.join(crowded, ["host", "parent"]).where(F.col("n") * most_values < F.col("total"))
            .select("host", "parent", "segment", F.lit(True).alias("rare")))
    named = segments.join(rare, ["host", "parent", "segment"], "left").groupBy("host", "shape").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(
            "depth", F.when(F.col("rare"), "*").otherwise(F.col("segment")).alias("segment")))),
            lambda s: s["segment"]), "/").alias("template"))
    return shapes.join(named, ["host", "shape"])


def _branch_purity(templates: DataFrame, slack: float, smoothed: Callable[[str, str], Column]) -> DataFrame:
    """``host``, ``branch`` and ``branch_purity``: the blocked share over the branch and its alike siblings.

    Two branches are alike when a chi-square test does not tell their templates' page
    counts apart by more than ``slack``, most pages of one lie under templates of both,
    and their labels, where both have some, do not disagree.
    """
    branches = templates.groupBy("host", "branch").agg(
        F.sum("n").alias("n"), F.count("*").alias("kinds"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    one, other = (templates.select("host", "below", F.col("branch").alias(f"branch_{i}"), F.col("n").alias(f"n_{i}")) for i in "ab")
    # Crowded parents have their rare segments as one wildcard, so a host has few branches to pair.
    deep = F.length("below") > 1
    pairs = one.join(other, ["host", "below"]).where("branch_a != branch_b").groupBy("host", "branch_a", "branch_b").agg(
        F.sum(F.col("n_a") * F.col("n_b") / (F.col("n_a") + F.col("n_b"))).alias("common"), F.count("*").alias("shared"),
        F.sum(F.when(deep, F.col("n_a")).otherwise(0)).alias("deep_a"), F.sum(F.when(deep, F.col("n_b")).otherwise(0)).alias("deep_b"))
    for i in "ab":
        pairs = pairs.join(branches.select("host", *[F.col(c).alias(f"{c}_{i}") for c in branches.columns[1:]]), ["host", f"branch_{i}"])
    size = {i: F.col(f"n_{i}").cast("double") for i in "ab"}
    pages = size["a"] + size["b"]
    distance = pages - F.col("common") * pages * pages / (size["a"] * size["b"])
    freedom = F.greatest(F.col("kinds_a") + F.col("kinds_b") - F.col("shared") - 1, F.lit(1))
    same_spread = distance <= freedom + 2 * F.sqrt(2 * freedom) + slack * F.least(size["a"], size["b"])
    overlap = F.greatest(F.col("deep_a") / size["a"], F.col("deep_b") / size["b"]) >= 0.5
    labels = {i: F.col(f"labelled_{i}").cast("double") for i in "ab"}
    all_labels, bad = labels["a"] + labels["b"], F.col("blocked_a") + F.col("blocked_b")
    same_labels = (F.abs(F.col("blocked_a") * labels["b"] - F.col("blocked_b") * labels["a"])
                   <= 2 * F.sqrt(bad * (all_labels - bad) * labels["a"] * labels["b"] / F.greatest(all_labels, F.lit(1.0))))
    siblings = pairs.where(same_spread & overlap & same_labels).select(
        "host", F.col("branch_a").alias("branch"), F.col("labelled_b").alias("labelled"), F.col("blocked_b").alias("blocked"))
    return (branches.select(*siblings.columns).unionByName(siblings).groupBy("host", "branch")
            .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
            .select("host", "branch", smoothed("blocked", "labelled").alias("branch_purity")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, key: str = "page_id", url: str = "url",
               most_values: int = 20, threshold: float = 0.5, prior: float = 0.2, prior_pages: float = 5.0,
               slack: float = 0.01) -> DataFrame:
    """One row per page: key, ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    The longest matching rule decides and labels the page.  Other pages are blocked
    when their template's blocked share reaches ``threshold``.  It is smoothed by
    ``prior_pages`` pages with the share of its branch and alike branches, and that by as
    many with a share of ``prior``, which alone counts on a host without labels.
    """
    host, path = url_parts(F.col(url).cast("string"))
    rule, verdict = matching_rule(rules)
    judged = (pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
              .withColumn("rule", rule).withColumn("known", verdict)
              .withColumn("shape", F.regexp_replace("path", "[0-9]+", "*")))
    shapes = judged.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("known").alias("labelled"), F.count_if(F.col("known") == "block").alias("blocked"))
    placed = _templates(shapes, most_values)
    templates = (placed.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("n", "labelled", "blocked")])
                 .withColumn("branch", F.expr("substring_index(template, '/', 2)"))
                 .withColumn("below", F.expr("substring(template, length(branch) + 1)")))

    def smoothed(bad: str, n: str, share: Column | float = prior) -> Column:
        return (F.col(bad) + share * prior_pages) / (F.col(n) + prior_pages)

    learned = templates.join(_branch_purity(templates, slack, smoothed), ["host", "branch"]).select(
        "host", "template", F.when(smoothed("blocked", "labelled", F.col("branch_purity")) >= threshold, "block")
        .otherwise("allow").alias("learned"))
    outcome = placed.select("host", "shape", "template").join(learned, ["host", "template"])
    return judged.join(outcome, ["host", "shape"], "left").select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("known", "learned").alias("verdict"), "template")

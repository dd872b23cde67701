"""Address filter: rules first, then trust and distrust spread over links.

A short list of rules allows or blocks parts of the web.  Pages that no rule
fits are judged by their host.  A host is a trusted seed if the rules allow
more of its pages than they block, and a distrusted one if they block more; each
page in excess weighs the same.  Trust follows links (a good host
links to good hosts); distrust runs against them (who links to a bad host is
suspect).  Both are personalised PageRanks over the graph of hosts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand.workspace import shared_root

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Hosts of links to other sites; links without a host stay on their own.
LINKED_HOST = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^"'/?#\s>]+)"""
#: Share of a score that goes on over links in each step.
DAMPING = 0.85
STEPS = 12
#: Hosts whose distrust is a larger share of their total score are blocked.
MOST_DISTRUST = 0.5
#: Less distrust than this blocks nobody.  A host with one blocked page has 0.15, one that only links to it 0.13.
LEAST_DISTRUST = 0.05


class UrlRule(NamedTuple):
    """Allows or blocks a host, with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def lower_host(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def rule_column(rules: Sequence[UrlRule], host: Column, path: Column, value: str) -> Column:
    """``rule`` or ``verdict`` of the longest rule that fits; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        own = rule.host + rule.path if value == "rule" else rule.verdict
        out = F.when(rule.fits(host, path), F.lit(own)).otherwise(out)
    return out


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct ``source, target`` pairs of hosts: links in ``html``, and each host with its parent domain.

    A parent counts only if it has pages itself.  Registries such as ``co.uk``
    have none, so they tie no strangers together.
    """
    links = pages.select(
        F.col("host").alias("source"),
        F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1))).alias("target"),
    ).select("source", lower_host(F.col("target")).alias("target"))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    hosts = pages.select("host").distinct()
    family = hosts.select("host", parent.alias("parent")).join(hosts.withColumnRenamed("host", "parent"), "parent", "left_semi")
    family = family.select("host", "parent")
    return (
        links.union(family)
        .union(family.select("parent", "host"))
        .filter("source != target and source != '' and target != ''")
        .distinct()
    )


def spread(edges: DataFrame, seeds: DataFrame, steps: int = STEPS, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of ``node`` by ``kind``, from ``kind, node, seed``, in units of the seeds.

    ``edges`` are ``kind, source, target``.  Each step is cut off in the
    shared checkpoint folder, so that plans stay short and lost executors
    cost one step.
    """
    shared_root(edges.sparkSession)
    out = edges.groupBy("kind", "source").agg(F.count("*").alias("degree"))
    flow = edges.join(out, ["kind", "source"]).checkpoint()
    start = seeds.select("kind", "node", F.col("seed").cast("double").alias("score")).checkpoint()
    ranks = start
    for _ in range(steps):
        moved = flow.join(ranks.withColumnRenamed("node", "source"), ["kind", "source"]).select(
            "kind", F.col("target").alias("node"), (damping * F.col("score") / F.col("degree")).alias("score")
        )
        kept = start.withColumn("score", (1 - damping) * F.col("score"))
        ranks = moved.union(kept).groupBy("kind", "node").agg(F.sum("score").alias("score")).checkpoint()
    return ranks


def host_scores(addresses: DataFrame) -> DataFrame:
    """``host, trust, distrust`` of every host that a seed reaches.

    ``addresses`` has ``host, html`` and ``verdict``, the rules' or null.
    """
    edges = host_edges(addresses)
    both = edges.select(F.lit("trust").alias("kind"), "source", "target").union(
        edges.select(F.lit("distrust"), F.col("target"), F.col("source"))
    )
    excess = F.sum(F.when(F.col("verdict") == "allow", 1).otherwise(-1))
    judged = addresses.filter("verdict is not null").groupBy(F.col("host").alias("node")).agg(excess.alias("excess"))
    kind = F.when(F.col("excess") > 0, "trust").otherwise("distrust").alias("kind")
    seeds = judged.filter("excess != 0").select(kind, "node", F.abs("excess").alias("seed"))
    ranks = spread(both, seeds)
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy(F.col("node").alias("scored")).agg(score("trust"), score("distrust"))


def judge_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    most_distrust: float = MOST_DISTRUST,
    least_distrust: float = LEAST_DISTRUST,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of every page.

    The host stands after the first ``://``, A-Z lower-cased; a null address
    or one without ``://`` has an empty host and path.  Of the rules that fit,
    the longest decides; ``rule`` is null if none does.  Then the host is
    blocked if distrust makes up more than ``most_distrust`` of its score and is
    ``least_distrust`` or more, and allowed otherwise, also if no seed reaches it or there is no host.
    Repeated pages each get a row; other columns are ignored.
    """
    address = F.coalesce(F.col("url"), F.lit(""))
    parts = pages.select(
        "page_id",
        "html",
        lower_host(F.regexp_extract(address, ADDRESS, 1)).alias("host"),
        F.regexp_extract(address, ADDRESS, 2).alias("path"),
    )
    host, path = F.col("host"), F.col("path")
    judged = parts.withColumn("rule", rule_column(rules, host, path, "rule")).withColumn(
        "verdict", rule_column(rules, host, path, "verdict")
    )
    scores = host_scores(judged.select("host", "html", "verdict"))
    bad = F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust"))
    bad = bad & (F.col("distrust") >= least_distrust)
    return judged.join(scores, F.col("host") == F.col("scored"), "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )

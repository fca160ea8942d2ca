"""URL filtering by rules and by trust spread over the graph of hosts.

Rules allow or block hosts with their subdomains, below a path. Pages no rule fits are
judged by their host: trust spreads from allowed hosts along links (personalised
PageRank), and distrust from blocked hosts against them, as a host that links to a blocked
one is itself suspect. A host whose distrust outweighs its trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.tables import keep, read_corpus_table

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?([^"'\s>]+)"""

ROUNDS_A_STEP = 8
"""Rounds of spreading trust between two looks at how much still changes."""


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", True), Rule("example.org", "/es/", False), Rule("example.org", "/en/1", False),
         Rule("com", "/fr/", True), Rule("com", "/de/", False))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct (``rule``, ``allow``), or null."""
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


EQUAL = 1e-9
"""Scores that differ relatively by less are equal: the order of adding them up varies."""


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target``, ``weight``.

    ``pages`` has ``host`` and ``html``. Links inside a host say nothing about others. A
    host and the domain it belongs to vouch for each other with one link each way, up to
    the registered domain.
    """
    links = (pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
             .where("link LIKE '%://%' OR link LIKE '//%'")
             .select(F.col("host").alias("source"),
                     host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))).alias("target")))
    # Every domain above a host, at any depth, up to one that begins with an empty label.
    domains = F.expr("""transform(filter(sequence(1, size(labels)), i -> NOT array_contains(slice(labels, 1, i - 1), '')),
                                  i -> array_join(slice(labels, i, size(labels)), '.'))""")
    above = (pages.select("host").distinct().withColumn("labels", F.split("host", r"\.")).select(F.explode(domains).alias("source"))
             .withColumn("target", F.regexp_extract("source", r"^[^.]+\.(.+\..+)$", 1)).where("target <> ''").distinct())
    both = above.union(above.select("target", "source"))
    return (links.union(both).where("source <> '' AND target <> '' AND source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight")))


def spread_trust(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-6, damping: float = 0.85) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` for every host that any of either reaches.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, in one unit, such as pages. Trust moves from a host
    to those it links to, distrust to those that link to it, in proportion to the links;
    a share of 1 - ``damping`` starts at the seeds in each round. The rounds end when the
    scores change by less than ``tolerance`` in sum and no further host is reached.
    """
    def shared(start: str, end: str, kind: str) -> DataFrame:
        total = links.groupBy(start).agg(F.sum("weight").alias("total"))
        return links.join(total, start).select(F.col(start).alias("host"), F.col(end).alias("next"), F.lit(kind).alias("kind"),
                                               (damping * F.col("weight") / F.col("total")).alias("share"))

    moves = keep(shared("source", "target", "trust").union(shared("target", "source", "distrust")), "moves")
    total = float(seeds.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 1)
    start = keep(reduce(DataFrame.union, (
        seeds.where(F.col(kind) > 0).select("host", F.lit(kind).alias("kind"), (F.col(kind) / total).alias("score"))
        for kind in ("trust", "distrust"))), "seeds")
    restart = start.withColumn("score", (1 - damping) * F.col("score"))
    state, change, reached, known = start, 1.0, 0, -1
    while change >= tolerance or reached > known:
        before, known = state, reached
        for _ in range(ROUNDS_A_STEP):
            moved = moves.join(state, ["host", "kind"]).select(F.col("next").alias("host"), "kind", (F.col("score") * F.col("share")).alias("score"))
            state = moved.union(restart).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        state = keep(state, "trust")
        moved = state.union(before.withColumn("score", -F.col("score"))).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        change, reached = moved.agg(F.coalesce(F.sum(F.abs("score")), F.lit(0.0)), F.count(F.lit(1))).first()
    amount = {kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")}
    return state.groupBy("host").agg(*amount.values())


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 1.0) -> DataFrame:
    """A ``verdict`` (``allow`` or ``block``) for each page (``page_id``, ``url``, ``html``).

    The longest rule that fits decides and is named in ``rule``. Otherwise the page's host
    does: it is blocked if its distrust is over ``tolerance`` times its trust. A host that
    neither reaches, and an unreadable or null url, is allowed. Also returned: ``host``,
    ``path``, ``trust`` and ``distrust``.
    """
    read = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    read = read.withColumn("found", matching_rule(rules, F.col("host"), F.col("path")))
    seeds = read.where("found IS NOT NULL").groupBy("host").agg(
        F.count_if("found.allow").alias("trust"), F.count_if(~F.col("found.allow")).alias("distrust"))
    scores = spread_trust(keep(host_links(read), "host-links"), seeds)
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    allowed = F.coalesce("found.allow", distrust <= tolerance * (1 + EQUAL) * trust)
    return (read.drop("html").join(scores, "host", "left")
            .select("page_id", "host", "path", "found.rule", F.when(allowed, "allow").otherwise("block").alias("verdict"),
                    trust.alias("trust"), distrust.alias("distrust")))


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all pages under the standing rules; see ``judge_pages``."""
    return judge_pages(read_corpus_table(spark, tables_dir, "pages"))

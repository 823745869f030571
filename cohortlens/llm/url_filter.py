"""Verdicts on web addresses: by rules for sites and paths, else by the host's reputation.

Reputation comes from pages whose content was judged. A host with few judged pages says
little by itself, so its share of bad pages is drawn towards that of its registered domain,
which in turn is drawn towards that of its suffix and of all pages. Each step is a
beta-binomial model whose strength is estimated from how much the groups differ. A host is
blocked once the lower bound of its posterior exceeds what is tolerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Labels under which country registries sell names, as in example.co.uk.
REGISTRY_LABELS = ["ac", "co", "com", "edu", "gob", "gov", "gouv", "ne", "net", "or", "org"]

# Share of bad pages that a host may have, and how many standard deviations its mean must lie above.
TOLERATED = 0.2
DEVIATIONS = 2.0
# Bounds of the prior's strength, in pages.
WEAKEST, STRONGEST = 1.0, 1000.0

# A page is bad if one of so many visible characters is one of these symbols.
SYMBOLS = "#*$%|"
CHARS_PER_SYMBOL = 10
INVISIBLE = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z]+;|\s+"


def address_parts(url: str) -> tuple[Column, Column]:
    """Host and path of the address in column ``url``; both empty without ``://`` or for null."""
    after = F.when(F.col(url).contains("://"), F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(after, r"\A[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1)


def is_bad_page(html: str) -> Column:
    """Whether symbols crowd the visible text; null for pages without any."""
    text = F.regexp_replace(html, INVISIBLE, "")
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.when(F.length(text) > 0, CHARS_PER_SYMBOL * symbols >= F.length(text))


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three where the second-last belongs to a country's registry.

    A port is left out. Numeric addresses are domains of their own.
    """
    name = F.regexp_replace(host, r"(:[0-9]*|\.)\z", "")
    registry = "|".join(REGISTRY_LABELS)
    domain = F.regexp_extract(name, rf"([^.]+\.(?:{registry})\.[^.]{{2}}|[^.]+\.[^.]+)\z", 1)
    return F.when(name.rlike(r"\A[0-9.]+\z|\A\[") | (domain == ""), name).otherwise(domain)


def drawn_to(groups: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Posterior share of bad pages for each group, given that of its parent by ``key``.

    Both tables have the counts ``pages`` and ``bad``; parents also have ``mean`` and
    ``strength``, their own prior. A group's pages are taken out of its parent, so that they
    count once. Adds ``prior`` and ``strength`` (the beta prior's mean and its weight in
    pages), ``mean`` and ``bound``.
    """
    above = parents.select(key, F.struct("pages", "bad", "prior", "strength").alias("_above"))
    joined = groups.join(above, key)
    others = F.col("_above.pages") - F.col("pages")
    prior = (F.col("_above.bad") - F.col("bad") + F.col("_above.strength") * F.col("_above.prior")) / (others + F.col("_above.strength"))
    evidence = others + F.col("_above.strength")
    known = materialize(joined.withColumns({"prior": prior, "evidence": evidence}).drop("_above"), "reputations")
    # Expected squares are n p (1 - p) (1 + (n - 1) r) with r = 1 / (strength + 1).
    chance = F.col("prior") * (1 - F.col("prior"))
    squares = F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) / chance)
    pairs = F.sum(F.col("pages") * (F.col("pages") - 1.0))
    found = known.agg(F.try_divide(squares - F.sum("pages"), pairs).alias("r")).first()["r"] or 0.0
    strength = min(max(1 / found - 1, WEAKEST), STRONGEST) if found > 0 else STRONGEST
    # A prior is worth no more pages than its mean was learned from.
    own = F.least(F.lit(strength), F.col("evidence"))
    weight = F.col("pages") + own
    mean = (F.col("bad") + own * F.col("prior")) / weight
    deviation = F.sqrt(mean * (1 - mean) / (weight + 1))
    return known.withColumns({"strength": own, "mean": mean, "bound": F.greatest(mean - DEVIATIONS * deviation, F.lit(0.0))}).drop("evidence")


def host_reputations(pages: DataFrame) -> DataFrame:
    """One row per ``host`` of ``pages``, which has a column ``bad``, null where unknown.

    Columns: ``host``, ``domain``, ``suffix``, ``pages`` and ``bad`` (counts of judged
    pages), ``mean`` and ``bound`` (of the share of bad pages). Hosts without judged pages
    have what their domain says.
    """
    counts = [F.count("bad").alias("pages"), F.count_if("bad").alias("bad")]
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    hosts = pages.groupBy("host").agg(*counts).withColumn("domain", registered_domain(F.col("host")))
    suffix = F.when(F.col("domain").rlike(r"\A[0-9.]+\z|\A\["), "").otherwise(F.regexp_extract("domain", r"\.(.*)", 1))
    hosts = materialize(hosts.withColumns({"suffix": suffix, "all": F.lit(0)}), "hosts")
    domains = materialize(hosts.groupBy("domain", "suffix", "all").agg(*sums), "domains")
    suffixes = domains.groupBy("suffix", "all").agg(*sums)
    everything = suffixes.groupBy("all").agg(*sums).withColumns({"prior": F.lit(0.5), "strength": F.lit(1.0)})
    suffixes = drawn_to(suffixes, everything, "all")
    domains = drawn_to(domains, suffixes, "suffix")
    return drawn_to(hosts, domains, "domain").select("host", "domain", "suffix", "pages", "bad", "mean", "bound")


def rules_by_host(hosts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``host`` and ``rules``: those for the host or a domain above it, the longest first.

    Only hosts with rules have a row.
    """
    parts = [(r.partition("/")[0], "/" + r.partition("/")[2], r, verdict) for verdict, r in rules]
    table = hosts.sparkSession.createDataFrame(parts, "site string, path string, rule string, verdict string")
    labels, most = F.split("host", r"\."), max((p[0].count(".") + 1 for p in parts), default=0)
    ends = [F.when(F.size(labels) >= k, F.array_join(F.slice(labels, -k, k), ".")) for k in range(1, most + 1)]
    above = hosts.select("host", F.explode(F.array_compact(F.array(*ends))).alias("site")) if ends else hosts.select("host", F.col("host").alias("site"))
    rule = F.struct((-F.length("rule")).alias("order"), "rule", "path", "verdict")
    return above.join(table, "site").groupBy("host").agg(F.array_sort(F.collect_set(rule)).alias("rules"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_column: str = "page_id", tolerated: float = TOLERATED) -> DataFrame:
    """Verdict on every row of ``pages`` (columns ``url`` and ``html``).

    ``rules`` are pairs like ``("block", "example.com/de/")``: a rule holds for its host and
    all hosts below it, where the path starts with the rule's. The longest one decides.
    Without any, a host is blocked if its share of bad pages exceeds ``tolerated`` for all
    we can tell, by the posterior's lower bound.

    Returns the id, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and
    ``bound``. Addresses that are null or lack ``://`` share the empty host. Repeated and
    null ids are kept. Reputations are learned from the same pages; those without text
    count for nothing.
    """
    host, path = address_parts("url")
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    judged = pages.select(host.alias("host"), is_bad_page("html").alias("bad"))
    reputations = host_reputations(judged)
    hosts = materialize(reputations.join(rules_by_host(reputations, rules), "host", "left").select("host", "bound", "rules"), "host-verdicts")
    # One small row per host: Spark broadcasts them if they fit and else splits hosts with many pages.
    known = parts.join(hosts, "host").withColumn("fits", F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), 0))
    verdict = F.coalesce("fits.verdict", F.when(F.col("bound") > tolerated, "block").otherwise("allow"))
    return known.select(id_column, "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"), "bound")

"""URL filtering by rules and by the reputation of hosts.

Rules block or allow a host with all its subdomains, optionally below a path.
Pages that no rule covers are judged by labelled outcomes of other pages: the
share of good pages of a host is shrunk towards that of its registered domain,
which is shrunk towards its suffix, and that towards the overall share.  How
strongly is read from the data (a beta-binomial prior fitted by moments at
each level).  A page is blocked when even the upper bound of its host's share
is below a limit, so hosts with few labels are judged by their surroundings.

Only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import stored

#: (host, path, verdict)
Rule = tuple[str, str, str]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level names under which domains are registered in country zones.
REGISTRY_NAMES = ("ac", "co", "com", "edu", "gov", "net", "org")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty where it is null or has no ``://``.

    Only the letters A-Z of the host are lower-cased; a port stays with it."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def is_address(name: Column) -> Column:
    """True for an IP address in place of a host name."""
    return name.rlike(r"^([0-9]{1,3}\.){3}[0-9]{1,3}$") | name.startswith("[")


def registered_domain(host: Column) -> Column:
    """The host's last two labels, or three below names such as ``co.uk``, without a
    port.  IP addresses stay whole."""
    host = F.regexp_replace(host, ":[0-9]*$", "")
    labels = F.split(host, r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*REGISTRY_NAMES)
    return F.when(is_address(host), host).when(country, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def public_suffix(domain: Column) -> Column:
    """What follows the first label of a registered domain; IP addresses share one suffix."""
    return F.when(is_address(domain), "(address)").when(F.instr(domain, ".") > 0, F.regexp_extract(domain, r"^[^.]*\.(.*)$", 1)).otherwise(domain)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that covers a page, as struct(size, rule, verdict), or null."""
    found = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(below),
            F.struct(F.lit(len(name + below)).alias("size"), F.lit(name + below).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, below, verdict in rules
    ]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return reduce(lambda a, b: F.greatest(a, b), found, F.greatest(none, none)) if found else none


def prior_strength(groups: DataFrame) -> tuple[float, float]:
    """Overall share of good outcomes, and how many outcomes the prior counts for.

    ``groups`` has good and n for each group.  Moments of the beta-binomial:
    the more the groups differ, the weaker the prior."""
    total = groups.agg(F.sum("good"), F.sum("n"), F.sum(F.col("n") * F.col("n")), F.count("*")).first()
    good, n, squares, count = (float(x or 0) for x in total)
    if n == 0:
        return 0.5, 2.0
    mean = min(max(good / n, 1e-6), 1 - 1e-6)
    spread = groups.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2))).first()[0]
    binomial, free = mean * (1 - mean), n - squares / n - (count - 1)
    overlap = (spread - binomial * (count - 1)) / (binomial * free) if free > 0 else 0.0
    return mean, min(max(1 / max(overlap, 1e-4) - 1, 1.0), 10_000.0)


def shrink(groups: DataFrame, parents: DataFrame | None, parent: str, overall: tuple[float, float]) -> DataFrame:
    """``groups`` with ``share`` and ``weight`` of its posterior, given its parents'."""
    mean, strength = overall
    prior = F.lit(mean)
    if parents is not None:
        groups = groups.join(parents.select(F.col("name").alias(parent), F.col("share").alias("_prior")), parent, "left")
        prior = F.coalesce("_prior", prior)
    weight = F.col("n") + F.lit(strength)
    return groups.withColumns({"weight": weight, "share": (F.col("good") + prior * strength) / weight}).drop("_prior")


def host_reputation(hosts: DataFrame, z: float = 1.64) -> DataFrame:
    """host, share, low, high for ``hosts`` (host, good, n; n may be 0).

    ``low`` and ``high`` bound the share of good pages at ``z`` deviations."""
    domain = registered_domain(F.col("host"))
    hosts = hosts.withColumn("domain", domain).withColumn("suffix", public_suffix(F.col("domain")))
    domains = hosts.groupBy(F.col("domain").alias("name"), "suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = domains.groupBy(F.col("suffix").alias("name")).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    known = F.col("n") > 0
    by_suffix = shrink(suffixes, None, "", prior_strength(suffixes.where(known)))
    by_domain = shrink(domains, by_suffix, "suffix", prior_strength(domains.where(known)))
    by_host = shrink(hosts, by_domain, "domain", prior_strength(hosts.where(known)))
    margin = z * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return by_host.select("host", "share", (F.col("share") - margin).alias("low"), (F.col("share") + margin).alias("high"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least_share: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict, and the host's good_share with its upper bound.

    ``outcomes`` holds page_id and good (0 or 1) for labelled pages.  Pages
    without a host are judged by the overall share, as are all pages when there
    are no outcomes.  Repeated pages are judged alike, each in its own row."""
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    good = F.coalesce(F.col("good").cast("double"), F.lit(0.0))
    seen = F.when(F.col("good").isNotNull(), 1).otherwise(0)
    one_label = outcomes.groupBy("page_id").agg(F.max("good").alias("good"))
    hosts = rows.join(one_label, "page_id", "left").groupBy("host").agg(F.sum(good).alias("good"), F.sum(seen).alias("n"))
    reputation = host_reputation(stored(hosts, "host_outcomes")).withColumnRenamed("host", "_host")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = rows.withColumn("_rule", rule).join(reputation, F.col("host") == F.col("_host"), "left")
    by_host = F.when(F.col("high") < least_share, "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", by_host).alias("verdict"),
        F.col("share").alias("good_share"),
        F.col("high").alias("good_share_bound"),
    )

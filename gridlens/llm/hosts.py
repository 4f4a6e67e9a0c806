"""URL filtering by rules and by the reputation of hosts.

Pages with a known outcome give each host a count of unwanted pages.  Few labels say little,
so a host's share is shrunk towards that of its registered domain, which is
shrunk towards its suffix, and that towards all pages: beta-binomial priors whose
strength is estimated from how much the shares at each level differ.  A host is
blocked when the lower bound of its posterior share is above the limit.

Only built-in column functions are used.  A null URL, or one without ``://``, has
an empty host and path.  Rows with equal URLs get equal verdicts.  Without any
labelled page nothing is blocked by reputation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.session import shared_dir

#: Suffixes of two labels under which domains are registered.
TWO_PART_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                     "com.mx", "com.sg", "com.tr", "com.tw", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")


def host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_PART_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain(host: Column, suffix: Column) -> Column:
    """The suffix and the label before it."""
    return F.when(suffix.contains("."), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and start of the path, such as ``net/``) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _strength(groups: DataFrame) -> float:
    """Pseudo-counts of the prior from the spread of shares ``bad / n`` around their ``prior`` means."""
    noise = F.col("prior") * (1 - F.col("prior"))
    row = groups.where("n > 0").agg(
        F.sum(F.col("n") * (F.col("bad") / F.col("n") - F.col("prior")) ** 2 - noise).alias("excess"),
        F.sum((F.col("n") - 1) * noise).alias("room")).first()
    spread = row["excess"] / row["room"] if row["room"] else 0.0
    return 1 / min(max(spread, 0.001), 0.9) - 1


def reputation(labelled: DataFrame, host_col: str = "host", unwanted_col: str = "unwanted", deviations: float = 2.0) -> DataFrame:
    """Each host of ``labelled`` with its ``share`` of unwanted pages after shrinking, and that share's lower ``bound``.

    Pages whose outcome is null count for nothing, but their hosts are rated.
    """
    shared_dir(labelled.sparkSession)
    sites = labelled.groupBy(F.col(host_col).alias("host")).agg(
        F.count(unwanted_col).alias("n"), F.coalesce(F.sum(F.col(unwanted_col).cast("long")), F.lit(0)).alias("bad"))
    sites = sites.withColumn("suffix", suffix(F.col("host"))).withColumn("domain", domain(F.col("host"), F.col("suffix"))).checkpoint()
    total = sites.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((total[1] or 0) + 0.5) / ((total[0] or 0) + 1)
    level = sites.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).withColumn("prior", F.lit(overall))
    above = _posterior(level).select("suffix", F.col("share").alias("prior"))
    level = sites.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(above, "suffix")
    above = _posterior(level).select("domain", F.col("share").alias("prior"))
    hosts = _posterior(sites.join(above, "domain"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return hosts.select("host", "n", "bad", "share", (F.col("share") - deviations * error).alias("bound"))


def _posterior(level: DataFrame) -> DataFrame:
    """Mean and weight of the beta posterior of each group."""
    level = level.checkpoint()
    strength = _strength(level)
    return level.withColumn("weight", F.col("n") + strength).withColumn("share", (F.col("bad") + strength * F.col("prior")) / F.col("weight"))


def judge(pages: DataFrame, rules: dict[str, str], outcome: Column | None = None, limit: float = 0.5, url_col: str = "url",
          id_col: str = "page_id") -> DataFrame:
    """``id_col``, ``host``, ``path``, the fitting ``rule`` and the ``verdict``: the rule's, else by reputation.

    ``outcome`` says of a page whether it is unwanted; null where nobody knows.  Without it, hosts are known by their
    pages that a rule has settled.
    """
    site, start = host(F.col(url_col)), path(F.col(url_col))
    settled = F.lit(None).cast("string")
    for rule, says in rules.items():
        settled = F.when(F.col("rule") == rule, says).otherwise(settled)
    known = F.lit(None).cast("boolean") if outcome is None else outcome
    sites = pages.select(F.col(id_col), site.alias("host"), start.alias("path"), fitting_rule(site, start, rules).alias("rule"), known.alias("unwanted"))
    if outcome is None:
        sites = sites.withColumn("unwanted", settled == "block")
    rated = reputation(sites).select("host", (F.col("bound") > limit).alias("bad")).checkpoint()
    return sites.join(rated, "host", "left").select(
        id_col, "host", "path", "rule", F.coalesce(settled, F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"))

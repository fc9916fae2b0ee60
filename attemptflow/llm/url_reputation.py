"""Allowing or blocking urls by hand-written rules and by the reputation of their host.

A host's share of good pages is uncertain while few of its pages are labelled.
Empirical Bayes shrinks it: the labelled outcomes of a host update a beta prior
centred on its registered domain, whose own share is shrunk towards its suffix,
and that towards all pages. The weight of each prior comes from how much the
groups really differ beyond the noise of counting. A host is blocked only when
the upper bound of its posterior share is still bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from attemptflow.llm.staging import staged

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GOOD_SHARE = 0.5      # a host is blocked when its share of good pages is surely below
BOUND_DEVIATIONS = 2.0  # standard deviations from the posterior mean to its upper bound
PRIOR_PAGES = (2.0, 1000.0)  # least and greatest weight of a prior, in pages
# Common endings of two labels under which anyone can register a name.
PUBLIC_SUFFIXES = (
    r"(?:co|org|me|ltd|plc|net|ac|gov)\.uk", r"(?:com|net|org|edu|gov)\.(?:au|br|cn|tw|hk|sg|my|mx|ar|tr|ua)",
    r"(?:co|or|ne|ac|go)\.(?:jp|kr)", r"(?:co|net|org|ac|govt)\.nz", r"(?:co|org|net|ac|gov)\.(?:in|za|il)")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, such as ``example.org/es/``; null where none does.

    A rule fits its host and all subdomains when the path begins with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three where the last two are a public suffix."""
    return F.regexp_extract(host, rf"([^.]*\.)?(?:{'|'.join(PUBLIC_SUFFIXES)}|[^.]*)$", 0)


def host_suffix(host: Column) -> Column:
    return F.regexp_extract(host, r"[^.]*$", 0)


def _shrunk(groups: DataFrame) -> DataFrame:
    """Groups (good, n, prior) with the posterior mean of their share and the prior's weight.

    The weight is the method-of-moments estimate of a beta-binomial: it is high
    where groups spread around their priors no more than counting explains.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    excess, pairs = groups.where("n > 0").agg(
        F.sum((F.col("good") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * noise),
        F.sum(F.col("n") * (F.col("n") - 1) * noise)).first()
    least, most = PRIOR_PAGES
    weight = min(max(pairs / excess - 1, least), most) if pairs and excess > 0 else most
    return groups.withColumn("weight", F.lit(weight)).withColumn(
        "mean", (F.col("good") + F.col("weight") * F.col("prior")) / (F.col("n") + F.col("weight")))


def _under(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    return children.join(parents.select(key, F.col("mean").alias("prior")), key)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages per host.

    Takes ``host`` and ``good`` (1, 0 or null where a page has no label).
    Returns ``host``, ``good``, ``n`` (labelled pages), ``mean`` and ``upper``,
    the bound that the share stays below with high probability. Hosts without
    labelled pages get what their domain and suffix suggest.
    """
    counted = outcomes.groupBy("host").agg(F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"),
                                           F.count("good").alias("n"))
    hosts = staged(counted.withColumn("domain", registered_domain(F.col("host")))
                   .withColumn("suffix", host_suffix(F.col("host"))), "hosts")
    totals = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    domains = hosts.groupBy("domain", "suffix").agg(*totals)
    good, n = hosts.agg(*totals).first()
    overall = ((good or 0) + 1) / ((n or 0) + 2)
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*totals).withColumn("prior", F.lit(overall)))
    domains = _shrunk(_under(domains, suffixes, "suffix"))
    posterior = _shrunk(_under(hosts, domains, "domain"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("weight") + 1))
    return posterior.select("host", "good", "n", "mean",
                            F.least(F.lit(1.0), F.col("mean") + BOUND_DEVIATIONS * deviation).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str]) -> DataFrame:
    """A verdict for every page's url: by the longest rule that fits, else by its host's reputation.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``url`` and ``good``
    as ``host_reputation`` takes it; other columns are ignored. ``rules`` maps
    rules to ``allow`` or ``block`` and is a short list written by hand. Returns
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``good_share`` and
    ``good_share_upper``. A url that is null or has no ``://`` has an empty host
    and path, and the empty host has a reputation like any other. Rows that
    repeat are judged one by one. Hosts without outcomes are allowed.
    """
    url = F.col("url").cast("string")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    reputation = host_reputation(outcomes.select(url_host(url).alias("host"), F.col("good").cast("double")))
    known = judged.join(reputation, "host", "left")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_host = F.when(F.col("upper") < GOOD_SHARE, F.lit("block")).otherwise(F.lit("allow"))
    return known.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"),
                        F.col("mean").alias("good_share"), F.col("upper").alias("good_share_upper"))

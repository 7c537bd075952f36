"""Filtering pages by fixed URL rules and, elsewhere, by the record of their host.

Pages with a known outcome teach a block rate for each host. A host with few
such pages says little by itself, so its rate is shrunk towards that of its
registered domain, which is shrunk towards its suffix, and that towards the
whole. How strongly is estimated from how much the rates differ at each level
(a beta-binomial model fitted by moments). A host is blocked only when its
rate is above one half with high posterior probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.tables import ascii_lower, read
from opinio.session import cut_lineage

#: (host, path, verdict); a rule holds for the host and its subdomains, and the longest that fits decides.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: A host is blocked when the lower posterior bound, so many standard deviations below the mean, is above LIMIT.
DEVIATIONS = 1.645
LIMIT = 0.5
#: Suffixes of two labels under which countries register domains, such as co.uk; elsewhere the last label is the suffix.
SHARED_SUFFIX = r"(^|\.)(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}$"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for a url without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url)))
    part = lambda k: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null where none does."""
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for h, p, _ in rules]
    order = sorted(range(len(rules)), key=lambda i: -len(rules[i][0] + rules[i][1]))
    pick = lambda value: F.coalesce(*[F.when(fits[i], F.lit(value(rules[i]))) for i in order], F.lit(None).cast("string"))
    return pick(lambda r: r[0] + r[1]), pick(lambda r: r[2])


def prior_strength(children: DataFrame, parent: str | None) -> float:
    """How many pages the parent's rate counts for, from the spread of the children's rates around it.

    Moment estimate of the beta-binomial correlation, pooled over all parents.
    """
    seen = children.where("n > 0")
    group = [parent] if parent else []
    own = seen.groupBy(*group).agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.count("*").alias("c"),
                                   F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("k") * F.col("k") / F.col("n")).alias("kk"))
    rate = F.col("k") / F.col("n")
    inner = rate * (1 - rate)
    spread = F.col("kk") - F.col("k") * rate
    top, low = own.where("n > 0").agg(
        F.sum(spread - inner * (F.col("c") - 1)),
        F.sum(inner * (F.col("n") - F.col("nn") / F.col("n") - (F.col("c") - 1)))).first()
    correlation = min(0.99, max(0.001, (top or 0.0) / low)) if low and low > 0 else 0.5
    return (1 - correlation) / correlation


def domain_and_suffix(host: Column, shared_suffix: str = SHARED_SUFFIX) -> tuple[Column, Column]:
    """Registered domain of ``host`` (its suffix and one label more, if there is one) and the suffix."""
    labels = F.split(host, r"\.")
    length = F.when(host.rlike(shared_suffix), 2).otherwise(1)
    last = lambda k: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - k + 1), k), ".")
    return last(length + 1), last(length)


def host_bounds(outcomes: DataFrame) -> DataFrame:
    """Per host: labelled pages, mean block rate and its lower posterior bound.

    ``outcomes`` has ``host`` and ``blocked`` (null where the outcome is
    unknown). Hosts without outcomes get what their domain and suffix suggest.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = cut_lineage(outcomes.groupBy("host").agg(F.count("blocked").alias("n"), F.count_if("blocked").alias("k"))
                        .withColumn("domain", domain).withColumn("suffix", suffix))
    tables = [hosts]
    for level, above in (("domain", ["suffix"]), ("suffix", [])):
        tables.append(tables[-1].groupBy(level, *above).agg(F.sum("n").alias("n"), F.sum("k").alias("k")))
    n, k = tables[-1].agg(F.sum("n"), F.sum("k")).first()
    rate = F.lit((k + 1) / (n + 2) if n else 0.5)
    rated = None
    for level, parent, table in zip(("suffix", "domain", "host"), (None, "suffix", "domain"), tables[::-1]):
        weight = prior_strength(table, parent)
        if rated is not None:
            table = table.join(rated, parent, "left")
            rate = F.col(f"{parent}_rate")
        table = table.withColumn("a", F.col("k") + weight * rate).withColumn("b", F.col("n") - F.col("k") + weight * (1 - rate))
        table = table.withColumn(f"{level}_rate", F.col("a") / (F.col("a") + F.col("b")))
        rated = table.select(level, f"{level}_rate")
    total = F.col("a") + F.col("b")
    deviation = F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))
    return table.select("host", F.col("n").alias("labelled"), F.col("host_rate").alias("block_rate"),
                        (F.col("host_rate") - DEVIATIONS * deviation).alias("lower_bound"))


def filter_pages(pages: DataFrame, rules=RULES, outcome: str | None = None) -> DataFrame:
    """Verdict for every row of ``pages``: page_id, host, path, rule, verdict, block_rate, lower_bound.

    ``outcome`` names a boolean column of known outcomes (true: blocked, null:
    unknown); without it the pages that a rule decides serve as outcomes.
    Other input columns are ignored. Rows may repeat; each is judged.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), *([F.col(outcome).alias("blocked")] if outcome else []))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("rule", rule).withColumn("ruled", verdict)
    known = F.col("blocked") if outcome else F.col("ruled") == "block"
    bounds = host_bounds(judged.select("host", known.alias("blocked")))
    by_record = F.when(F.col("lower_bound") > LIMIT, "block").otherwise("allow")
    return judged.join(bounds, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_record).alias("verdict"), "block_rate", "lower_bound")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return filter_pages(read(spark, data_dir, "pages"))

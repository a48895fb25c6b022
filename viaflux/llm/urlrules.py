"""Verdicts on URLs: listed rules first, then association rules mined from labelled URLs.

Spark's FP-growth finds combinations of URL tokens that nearly always come
with a label. The surviving rules are indexed by their rarest token, so a URL
is compared only with rules that share that token with it.
"""

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaflux.operators.joins import sized_broadcast

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.95
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: labels of the host, top-level domain apart, and words of the path."""
    labels = F.split(host, r"\.")
    names = F.transform(F.slice(labels, 1, F.greatest(F.size(labels) - 1, F.lit(0))), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.regexp_extract_all(path, F.lit(r"([\p{L}\p{N}]+)"), 1), lambda x: F.concat(F.lit("path:"), F.lower(x)))
    return F.array_distinct(F.concat(names, F.array(F.concat(F.lit("top:"), F.element_at(labels, -1))), words))


def listed(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(tokens, key, confidence)``: token combinations that come with the label ``block``.

    ``labelled`` has ``tokens`` and ``label``. A combination needs
    ``min_support`` of all labelled rows and ``min_confidence`` of its own;
    one that contains a shorter surviving combination is left out. ``key`` is
    the token of the combination with the fewest rows.
    """
    marked = labelled.select(F.array_union("tokens", F.array(F.concat(F.lit("label:"), F.col("label")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked)
    found = model.associationRules.where(F.array_contains("consequent", "label:block")).select(
        F.array_sort("antecedent").alias("tokens"), "confidence"
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    keyed = (
        found.select("tokens", "confidence", F.explode("tokens").alias("token"))
        .join(single, "token")
        .groupBy("tokens", "confidence")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    )
    shorter = found.select(F.col("tokens").alias("part"), F.col("tokens")[0].alias("first"))
    longer = keyed.select("tokens", F.explode("tokens").alias("first"))
    covered = longer.join(shorter, "first").where(
        (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
    )
    return keyed.join(covered.select("tokens").distinct(), "tokens", "left_anti")


def judge_urls(
    pages: DataFrame,
    rules: list[UrlRule],
    labelled: DataFrame | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest listed rule that fits decides; then any mined rule whose tokens
    all occur in the URL blocks it, and what is left is allowed. ``labelled``
    has ``url`` and ``label`` (allow or block); by default every URL is an
    example, labelled block if a listed rule blocks it and allow if not. A null URL or one without
    ``://`` has an empty host and path and is allowed. Null and repeated ids
    are judged like any other; other columns are not read.
    """
    url = F.col(url_column)
    seen = pages.select(F.col(id_column).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    seen = seen.withColumn("listed", listed(rules, F.col("host"), F.col("path")))
    tokens = tokens_of(F.col("host"), F.col("path"))
    if labelled is None:
        examples = seen.where("host <> ''").select(tokens.alias("tokens"), F.coalesce("listed.verdict", F.lit("allow")).alias("label"))
    else:
        url = F.col("url")
        examples = labelled.select(tokens_of(host_of(url), path_of(url)).alias("tokens"), "label").dropna()
    mined = sized_broadcast(mine_rules(examples, min_support, min_confidence).select("key", F.col("tokens").alias("needed")))
    # Equal hosts and paths are judged once; the index is asked only for URLs without a listed rule.
    open_urls = seen.where("listed is null and host <> ''").select("host", "path").distinct()
    blocked = (
        open_urls.withColumn("tokens", tokens)
        .withColumn("key", F.explode("tokens"))
        .join(mined, "key")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .select("host", "path", F.lit("block").alias("mined"))
        .distinct()
    )
    return seen.join(blocked, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined", F.lit("allow")).alias("verdict"),
    )

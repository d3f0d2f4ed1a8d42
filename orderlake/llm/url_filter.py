"""URL filtering: a list of host and path rules, extended by mined association rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import stored

ALLOW, BLOCK = "allow", "block"
#: Part of the labelled URLs that a token combination must stand in.
MIN_SUPPORT = 0.002
#: Part of the URLs with a combination that must be labelled for blocking.
MIN_CONFIDENCE = 0.9
#: Fewest tokens of a mined rule; a lone token such as a top-level domain says too little.
MIN_TOKENS = 2


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Verdict and text of the longest rule that fits, as a struct; null if none does.

    A rule such as ``example.com/en/`` fits the host, its subdomains, and paths
    that start with the rule's path.  Among rules of equal length, the first wins.
    """
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def url_tokens(host: Column, path: Column) -> Column:
    """What rules are mined from: all labels of the host, from the last, and all segments of the path.

    Tokens carry their position, so ``com`` as a domain differs from a path ``com``.
    Digits are folded, which keeps numbered pages together.
    """
    labels = F.reverse(F.filter(F.split(host, r"\."), lambda x: x != ""))
    segments = F.filter(F.split(path, "/"), lambda x: x != "")
    hosts = F.transform(labels, lambda x, i: F.concat(F.lit("host"), i, F.lit(":"), x))
    paths = F.transform(segments, lambda x, i: F.concat(F.lit("path"), i, F.lit(":"), F.regexp_replace(x, r"\d+", "0")))
    return F.array_distinct(F.concat(hosts, paths))


def mined_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that mark URLs for blocking, from ``tokens`` and ``verdict``.

    FP-growth leaves out the tokens below the minimum support, then finds the
    frequent combinations.  Kept are those that lead to blocking with enough
    confidence and have no shorter kept combination inside them.  Support is
    relative, so their number does not grow with the number of URLs, but it can
    double with each further frequent token that the same URLs hold.

    Returns ``rule`` (the sorted tokens), ``key`` (the token under which the
    rule is indexed: its rarest), ``confidence`` and ``support``.
    """
    mark = "verdict:"
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(mark), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = stored(
        model.associationRules.where((F.element_at("consequent", 1) == mark + BLOCK) & (F.size("antecedent") >= MIN_TOKENS))
        .select(F.array_sort("antecedent").alias("rule"), "confidence", "support"),
        "url-rules",
    )
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("token"), "freq")
    longer = rules.select("rule", F.explode("rule").alias("token"))
    rarest = longer.join(frequency, "token").groupBy("rule").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    # A rule is needless if one of its tokens can go and what is left still is a rule.
    shorter = rules.select(F.col("rule").alias("part"))
    needless = (
        longer.select("rule", F.array_remove("rule", F.col("token")).alias("part")).join(shorter, "part").select("rule").distinct()
    )
    return stored(rules.join(rarest, "rule").join(needless, "rule", "left_anti"), "url-rule-index")


def filtered_urls(
    pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url",
    min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Judge each URL by listed rules, and URLs that no rule fits by what the listed ones teach.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a rule text.
    URLs that they fit are the labels from which token combinations are mined;
    another URL is blocked if it holds every token of a mined combination.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if no listed one
    fits), ``verdict`` and ``mined`` (the combinations that fit, else null).
    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Repeated rows stay; an empty table gives an empty result.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path"))
    )
    labelled = judged.where("listed is not null and size(tokens) > 0").select("tokens", "listed.verdict")
    index = mined_rules(labelled, min_support, min_confidence).select("key", "rule")
    # Each distinct set of tokens is looked up once: its tokens find the rules indexed under them.
    sets = judged.where("listed is null and size(tokens) > 0").select("tokens").distinct()
    found = (
        sets.withColumn("key", F.explode("tokens")).join(index, "key")
        .where(F.size(F.array_except("rule", "tokens")) == 0)
        .groupBy("tokens").agg(F.array_sort(F.collect_list(F.array_join("rule", " "))).alias("mined"))
    )
    # Written first, so that the join can be broadcast, or split where one set is very common.
    return (
        judged.join(stored(found, "mined-verdicts"), "tokens", "left")
        .select(
            "page_id", "host", "path", F.col("listed.rule").alias("rule"),
            F.coalesce("listed.verdict", F.when(F.col("mined").isNotNull(), BLOCK).otherwise(ALLOW)).alias("verdict"),
            F.when(F.col("listed").isNull(), F.col("mined")).alias("mined"),
        )
    )

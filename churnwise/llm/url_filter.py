"""URL filtering with listed rules and mined association rules.

Listed rules name a host and a path prefix. Where none fits, rules mined from labelled pages decide:
FP-growth finds combinations of URL words that go with unwanted pages, support, confidence and the lift
over the share of unwanted pages prune them, and an inverted index (each rule under its rarest word) matches them to the pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import ascii_lower, read, stored

#: Action, host and path prefix.
LISTED_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Unwanted pages that a rule needs. A number, not a share: chance does not depend on the table's size.
MIN_PAGES = 20
MIN_CONFIDENCE = 0.8
#: Standard deviations by which a rule's confidence must exceed the share of unwanted pages.
MIN_DEVIATIONS = 5
#: Stands for an unwanted page among the words; no word has a blank.
_UNWANTED = "unwanted page"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return ascii_lower(host), path


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its action, both null where none does."""
    rule = action = F.lit(None).cast("string")
    for what, domain, prefix in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        rule, action = F.when(fits, domain + prefix).otherwise(rule), F.when(fits, what).otherwise(action)
    return rule, action


def url_words(url: Column) -> Column:
    """The distinct words of a URL, lower-cased; numbers carry no rule."""
    return F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(r"\p{L}{2,}"), 0))


def mine_rules(
    labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Word combinations of ``url`` that mark ``unwanted`` pages: ``words``, ``confidence`` and ``support``."""
    words = F.when(F.col("unwanted"), F.array_append("words", F.lit(_UNWANTED))).otherwise(F.col("words"))
    baskets = stored(labelled.select(url_words(F.col("url")).alias("words"), "unwanted").select(words.alias("items")))
    size = baskets.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.array_contains("items", _UNWANTED)).alias("unwanted")).first()
    rows = max(size["n"], 1)
    base = size["unwanted"] / rows
    # Half a page less, so that rounding does not ask for one more.
    share = (min_pages - 0.5) / rows
    model = FPGrowth(itemsCol="items", minSupport=min(share, 1.0), minConfidence=min_confidence).fit(baskets)
    pages = F.col("support") * rows / F.col("confidence")
    deviations = (F.col("confidence") - base) * F.sqrt(pages)
    significant = (F.col("confidence") > base) & (deviations >= MIN_DEVIATIONS * (base * (1 - base)) ** 0.5)
    return model.associationRules.filter(
        F.array_contains("consequent", _UNWANTED) & (F.col("support") >= share) & significant
    ).select(F.col("antecedent").alias("words"), "confidence", "support")


def matching_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that hold all words of some rule."""
    words = stored(urls.filter("url IS NOT NULL").select("url").distinct().withColumn("has", url_words(F.col("url"))))
    in_rules = rules.select(F.explode("words").alias("word")).distinct()
    posting = words.select("url", "has", F.explode("has").alias("word"))
    common = posting.join(in_rules, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    keyed = (
        rules.select("words", F.explode("words").alias("word"))
        .join(common, "word")
        .groupBy("words")
        .agg(F.min_by("word", F.struct("n", "word")).alias("word"))
    )
    return (
        posting.join(keyed, "word").filter(F.size(F.array_except("words", "has")) == 0).select("url").distinct()
    )


def judge_urls(pages: DataFrame, mined: DataFrame, rules: Sequence[tuple[str, str, str]] = LISTED_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A listed rule fits its host and all subdomains when the path starts with the rule's; the longest one
    wins. Other pages are blocked if a mined rule matches and allowed if not. Null urls are allowed.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, action = listed_rule(F.col("host"), F.col("path"), rules)
    blocked = matching_urls(pages, mined).withColumn("matched", F.lit(True))
    return (
        parsed.select("*", rule.alias("rule"), action.alias("action"))
        .join(blocked, "url", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("action", F.when(F.col("matched"), "block").otherwise("allow")).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every page; rules are mined from the pages whose id is labelled as toxic or as poor."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    labels = read(spark, data_dir, "labels")
    unwanted = F.coalesce((F.col("toxic") == 1) | (F.col("quality") == 0), F.lit(False))
    labelled = pages.filter("url IS NOT NULL").join(labels, F.col("page_id") == F.col("doc_id"))
    return judge_urls(pages, mine_rules(labelled.select("url", unwanted.alias("unwanted"))))

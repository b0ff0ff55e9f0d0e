"""URL filters: written host and path rules, and token combinations mined from labelled URLs.

Written rules decide first. For URLs that no rule covers, association rules decide: FP-growth
finds combinations of URL tokens that labelled URLs share, and those that nearly always come
with one verdict are kept. They are looked up through an inverted index, once per distinct
set of tokens, so a host with a large share of all URLs costs no more than its token sets.

Null URLs and those without ``://`` have an empty host and path and no tokens.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.session import materialize, new_run_dir

ALLOW, BLOCK = "allow", "block"
# A combination counts if it is found in this share of the labelled URLs at least ...
MIN_SUPPORT = 0.002
# ... and this share of them has one verdict.
MIN_CONFIDENCE = 0.8


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def _after_scheme(url: str) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substr(F.col(url), start + 3)).otherwise("")


def url_host(url: str = "url") -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end, as it is written."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[UrlRule], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; both null when none does.

    For a written list of rules: they become one expression, and no row is moved.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((F.col(host) == rule.host) | F.endswith(F.col(host), F.lit("." + rule.host))) & F.startswith(F.col(path), F.lit(rule.path))
        name, verdict = F.when(fits, str(rule)).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _words(text: Column, mark: str) -> Column:
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.concat(F.lit(mark), w))


def url_tokens(url: str = "url") -> Column:
    """The distinct words of host, path and query, marked by where they stand, in order of the alphabet.

    Every number becomes ``0``, as it names a page rather than a kind of page.
    """
    after = F.regexp_replace(F.lower(_after_scheme(url)), "[0-9]+", "0")
    parts = {"host": F.regexp_extract(after, "^[^/?#]*", 0), "path": F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1),
             "query": F.regexp_extract(after, "(?s)^[^?#]*(.*)", 1)}
    words = [_words(text, at + ":") for at, text in parts.items()]
    return F.coalesce(F.array_sort(F.array_distinct(F.concat(*words))), F.array().cast("array<string>"))


def _frequent_tokens(labelled: DataFrame, min_support: float) -> DataFrame:
    """(token, n, blocked, urls, total) of the tokens that enough labelled URLs have.

    ``urls`` is a checksum of the token sets that hold the token: tokens with equal ``n`` and
    ``urls`` are in the same URLs. There are no more frequent tokens than a URL's tokens, by
    average, divided by ``min_support``.
    """
    sets = labelled.groupBy("tokens").agg(F.count("*").alias("n"), F.count(F.when(F.col("verdict") == BLOCK, 1)).alias("blocked"))
    tokens = sets.select("n", "blocked", F.xxhash64("tokens").alias("urls"), F.explode("tokens").alias("token")).groupBy("token").agg(
        F.sum("n").alias("n"), F.sum("blocked").alias("blocked"), F.bit_xor("urls").alias("urls"))
    return tokens.crossJoin(F.broadcast(sets.agg(F.sum("n").alias("total")))).where(F.col("n") >= min_support * F.col("total"))


def token_groups(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """(token, item): every frequent token, and the first of those that are in the same URLs.

    Such tokens can stand for each other in every combination, so mining needs only one.
    """
    together = Window.partitionBy("n", "urls")
    return _frequent_tokens(labelled, min_support).select("token", F.min("token").over(together).alias("item"))


def with_items(token_sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct ``token_sets(tokens)`` with the ``items`` that their tokens stand for; sets without any are left out."""
    return token_sets.select("tokens", F.explode("tokens").alias("token")).join(F.broadcast(groups), "token").groupBy("tokens").agg(F.collect_set("item").alias("items"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(combination, verdict, confidence, support) from ``labelled(tokens, verdict)``.

    A combination is left out when it has one without one of its tokens that is as sure of the
    same verdict. No labelled URL, or none with tokens, gives no rules.

    FP-growth's work can double with every token that URLs have in common, so it is spared those
    that no longer combination needs: a token whose URLs all have one verdict is as sure alone,
    and one that all URLs have makes no other token surer.
    """
    spark = labelled.sparkSession
    tokens = materialize(_frequent_tokens(labelled, min_support), new_run_dir(spark, "frequent_url_tokens"))
    alone = F.col("blocked").isin(0, F.col("n")) | (F.col("n") == F.col("total"))
    verdicts = F.array(F.struct(F.lit(ALLOW).alias("verdict"), (F.col("n") - F.col("blocked")).alias("held")), F.struct(F.lit(BLOCK).alias("verdict"), F.col("blocked").alias("held")))
    single = tokens.where(alone).select("token", "n", "total", F.inline(verdicts)).select(
        F.array("token").alias("combination"), "verdict", (F.col("held") / F.col("n")).alias("confidence"), (F.col("held") / F.col("total")).alias("support"))
    single = single.where((F.col("confidence") >= min_confidence) & (F.col("support") >= min_support))
    mixed = [row.token for row in tokens.where(~alone).select("token").collect()]
    if not mixed:
        return single
    baskets = labelled.select(F.array_append(F.filter("tokens", lambda token: token.isin(mixed)), F.col("verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.select(F.array_sort("antecedent").alias("combination"), F.col("consequent")[0].alias("verdict"), "confidence", "support")
    # The verdicts are items too: only rules that lead from tokens to a verdict are of use.
    found = found.where(F.col("verdict").isin(ALLOW, BLOCK) & ~F.arrays_overlap("combination", F.array(F.lit(ALLOW), F.lit(BLOCK))))
    found = materialize(found, new_run_dir(spark, "mined_url_rules"))
    shorter = found.select(F.col("combination").alias("part"), "verdict", F.col("confidence").alias("part_confidence"))
    parts = found.select("*", F.explode("combination").alias("left_out")).withColumn("part", F.array_remove("combination", F.col("left_out")))
    needless = parts.join(shorter, ["part", "verdict"]).where("part_confidence >= confidence").select("combination", "verdict").distinct()
    return found.join(needless, ["combination", "verdict"], "left_anti").select("combination", "verdict", "confidence", "support").unionByName(single)


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``token_sets(tokens)`` that hold a rule's whole combination, with the verdict of the surest such rule.

    Each rule is filed under one of its tokens, the one that the fewest rules have, so a set
    of tokens meets few rules that don't fit. If rules disagree and are equally sure, the
    verdict is ``allow``.
    """
    posted = rules.select("*", F.explode("combination").alias("token"))
    spread = posted.groupBy("token").agg(F.count("*").alias("n_rules"))
    index = posted.join(spread, "token").groupBy("combination", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("n_rules", "token")).alias("token"))
    met = token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    fitting = met.where(F.size(F.array_except("combination", "tokens")) == 0)
    return fitting.groupBy("tokens").agg(F.max_by("verdict", F.struct("confidence", F.col("verdict") == ALLOW)).alias("mined_verdict"))


def judge_urls(urls: DataFrame, rules: list[UrlRule], url: str = "url") -> DataFrame:
    """Every row of ``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest written rule that fits, or null. URLs that have one are the labels
    from which combinations are mined for the others; a URL that neither covers is allowed.
    Columns of ``urls`` with these names are replaced.
    """
    name, verdict = longest_rule(rules, "host", "path")
    known = urls.withColumns({"host": url_host(url), "path": url_path(url)}).withColumns({"rule": name, "verdict": verdict})
    tokens = url_tokens(url)
    covered, open_urls = known.where(F.col("rule").isNotNull()), known.where(F.col("rule").isNull())
    spark = urls.sparkSession
    labelled = covered.select(tokens.alias("tokens"), "verdict")
    groups = materialize(token_groups(labelled), new_run_dir(spark, "url_token_groups"))
    items = with_items(labelled.select("tokens").distinct(), groups)
    # URLs without a frequent token count, too, in the share of URLs that have a combination.
    mined = mine_rules(labelled.join(items, "tokens", "left").select(F.coalesce("items", F.array().cast("array<string>")).alias("tokens"), "verdict"))
    open_items = with_items(open_urls.select(tokens.alias("tokens")).distinct(), groups)
    verdicts = match_rules(open_items.select(F.array_sort("items").alias("tokens")).distinct(), mined).withColumnRenamed("tokens", "_items")
    matched = open_items.join(verdicts, F.array_sort("items") == F.col("_items")).select(F.col("tokens").alias("_url_tokens"), "mined_verdict")
    return covered.unionByName(open_urls.join(matched, tokens == F.col("_url_tokens"), "left").withColumn(
        "verdict", F.coalesce("mined_verdict", F.lit(ALLOW))).drop("_url_tokens", "mined_verdict"))

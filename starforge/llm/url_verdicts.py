"""Allow or block URLs: explicit rules first, boosted trees on lexical features for the rest.

A rule is a host and a path, like ``example.org/en/``; it holds for the host and all subdomains if
the URL's path starts with the rule's. The longest rule wins. URLs that a rule decides are the
labelled examples: gradient-boosted trees learn from them how blocked URLs look (length, depth,
digits, entropy, parameters, how often the same host suffix is blocked) and judge all others.

A URL that is null or has no ``://`` has an empty host and path; the trees judge it too. Without any
labelled URL everything is allowed; with one kind only, everything gets that verdict.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.sources.tables import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digits", "dashes", "entropy", "parameters", "suffix_blocked", "site_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to a slash, question or hash mark; and the path after it."""
    rest = F.coalesce(F.when(F.contains(url, F.lit("://")), F.substr(url, F.position(F.lit("://"), url) + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else nulls."""
    rule = verdict = None
    for text in sorted(rules, key=len):  # the longest is tested first, as it is wrapped last
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule = F.when(fits, text) if rule is None else F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, rules[text]) if verdict is None else F.when(fits, rules[text]).otherwise(verdict)
    return (rule, verdict) if rules else (F.lit(None).cast("string"), F.lit(None).cast("string"))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _with_features(urls: DataFrame) -> DataFrame:
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))

    def surprise(total: Column, letter: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, letter, F.lit("")))) / size
        return total - share * F.log2(share)

    labels = F.split(host, r"\.")
    return urls.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"), "path_length": F.length(path).cast("double"),
        "host_depth": _count(host, r"\."), "path_depth": _count(path, "/"),
        "digits": _count(url, "[0-9]") / size, "dashes": _count(url, "[-_]") / size, "parameters": _count(url, "[?&]"),
        "entropy": F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda t, c: F.when(c == "", t).otherwise(surprise(t, c))),
        "suffix": F.element_at(labels, -1), "site": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."),
    })


def judge_urls(pages: DataFrame, rules: dict[str, str], max_rows: int = 200_000) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of (page_id, url).

    The trees are fitted on at most ``max_rows`` labelled URLs, drawn evenly by hash.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    rule, known = matching_rule(F.col("host"), F.col("path"), rules)
    urls = _with_features(urls.withColumns({"rule": rule, "known": known}))
    blocked = F.avg((F.col("known") == "block").cast("double"))
    for key in ("suffix", "site"):  # shares among labelled URLs, drawn towards a half where there are few
        share = urls.where("known IS NOT NULL").groupBy(key).agg(blocked.alias("share"), F.count(F.lit(1)).alias("n"))
        share = share.select(key, ((F.col("share") * F.col("n") + 1) / (F.col("n") + 2)).alias(f"{key}_blocked"))
        urls = urls.join(share, key, "left").fillna(0.5, [f"{key}_blocked"])
    urls = materialize(urls.select("page_id", "host", "path", "rule", "known", *FEATURES))

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = urls.where("known IS NOT NULL").orderBy(F.xxhash64("host", "path", "page_id")).limit(max_rows)
    sample = materialize(sample.select((F.col("known") == "block").cast("double").alias("label"), *FEATURES))
    kinds = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(kinds) < 2:
        judged = urls.withColumn("prediction", F.lit(max(kinds, default=0.0)))
    else:
        trees = GBTClassifier(maxIter=15, maxDepth=4, seed=3, subsamplingRate=0.8, cacheNodeIds=False)
        judged = trees.fit(assembler.transform(sample)).transform(assembler.transform(urls))
    verdict = F.coalesce("known", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))

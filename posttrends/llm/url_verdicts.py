"""Allow or block URLs: exact rules first, boosted trees for the rest.

A rule names a host and the start of a path and fits the host with all its
subdomains. URLs that a rule decides are labelled examples, and so are the
others of a host of which a rule blocks only a part: they count as allowed.
From these, gradient-boosted trees learn to judge URLs by their look.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.sources.stored import stored
from posttrends.sources.tables import table_path

# Trees are learned from at most about so many labelled URLs, picked by a hash of the URL; suffixes from all of them.
MAX_LABELLED = 20_000
TREES, TREE_DEPTH = 12, 4
# A suffix counts as this many average URLs besides the ones seen.
SUFFIX_PRIOR = 10.0


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits_host(self) -> Column:
        return (F.col("host") == self.host) | F.col("host").endswith("." + self.host)

    def fits(self) -> Column:
        return self.fits_host() & F.col("path").startswith(self.path)


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def with_url_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without a ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def with_rule(urls: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        rule, verdict = F.when(r.fits(), r.name).otherwise(rule), F.when(r.fits(), r.verdict).otherwise(verdict)
    return urls.withColumns({"rule": rule, "rule_verdict": verdict})


def _label(rules: Sequence[UrlRule]) -> Column:
    """1 for a blocked example, 0 for an allowed one, null for a URL that no rule tells about."""
    label = F.when(F.col("rule_verdict") == "block", 1.0).when(F.col("rule").isNotNull(), 0.0)
    for rule in rules:
        if rule.verdict == "block":
            label = label.when(rule.fits_host(), 0.0)
    return label


def _entropy(text: Column) -> Column:
    """Bits per character of a text's characters."""
    size = F.char_length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (size - F.char_length(F.replace(text, c, F.lit("")))) / size)
    return F.when(size > 0, F.aggregate(shares, F.lit(0.0), lambda sum_, p: F.when(p > 0, sum_ - p * F.log2(p)).otherwise(sum_))).otherwise(0.0)


def _look(url_col: str) -> dict[str, Column]:
    """Numbers that describe how a URL looks."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    digits = F.char_length(url) - F.char_length(F.translate(url, string.digits, ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "url_chars": F.char_length(url), "host_chars": F.char_length("host"), "path_chars": F.char_length("path"),
        "path_depth": F.regexp_count("path", F.lit("/+[^/]")), "host_depth": F.regexp_count("host", F.lit("[.]")),
        "digit_share": digits / size, "entropy": _entropy(F.col("host")),
        "parameters": F.regexp_count(query, F.lit("[^&]+")), "hyphens": F.regexp_count("host", F.lit("-")),
        "secure": F.lower(url).startswith("https").cast("int"),
    }


def _suffixes() -> dict[str, Column]:
    """The host's last one and last two labels."""
    return {"suffix_1": F.substring_index("host", ".", -1), "suffix_2": F.substring_index("host", ".", -2)}


def _suffix_statistics(labelled: DataFrame, overall: float) -> dict[str, DataFrame]:
    """Per suffix, the share of blocked URLs, drawn towards the overall share where few were seen."""
    share = (F.sum("blocked") + SUFFIX_PRIOR * overall) / (F.count(F.lit(1)) + SUFFIX_PRIOR)
    return {name: stored(labelled.groupBy(F.col(name).alias(f"known_{name}")).agg(share.alias(f"{name}_blocked")),
                         f"{name}-statistics") for name in _suffixes()}


def _with_features(urls: DataFrame, statistics: dict[str, DataFrame], overall: float) -> DataFrame:
    for name, table in statistics.items():
        urls = (urls.join(table, urls[name] == table[f"known_{name}"], "left").drop(f"known_{name}")
                .withColumn(f"{name}_blocked", F.coalesce(f"{name}_blocked", F.lit(overall))))
    return urls


def with_verdict(urls: DataFrame, rules: Sequence[UrlRule] = RULES, url_col: str = "url",
                 max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add host, path, rule, verdict and ``block_score`` (0 to 1) to every URL.

    Where a rule fits it decides. The trees decide the rest; if the rules
    label no URL, or all the same way, unlabelled URLs are allowed or get
    that one verdict. A null URL counts as empty.
    """
    parts = with_rule(with_url_parts(urls.drop("host", "path", "rule", "verdict", "block_score"), url_col), rules)
    parts = parts.withColumns(_look(url_col)).withColumns(_suffixes())
    labelled = parts.withColumn("blocked", _label(rules)).where(F.col("blocked").isNotNull())
    seen = labelled.agg(F.count(F.lit(1)).alias("n"), F.avg("blocked").alias("share")).first()
    if not seen.n or seen.share in (0.0, 1.0):
        judged = parts.withColumn("block_score", F.lit(seen.share or 0.0))
    else:
        share = min(1.0, max_labelled / seen.n)
        chosen = F.pmod(F.xxhash64(url_col), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
        sample = stored(labelled.where(chosen).select("blocked", *_look(url_col), *_suffixes()), "labelled-urls")
        statistics = _suffix_statistics(labelled, seen.share)
        names = [*_look(url_col), *(f"{name}_blocked" for name in statistics)]
        assembler = VectorAssembler(inputCols=names, outputCol="features")
        trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=TREE_DEPTH, seed=7)
        examples = assembler.transform(_with_features(sample, statistics, seen.share)).select("features", "blocked")
        model = PipelineModel([assembler, trees.fit(examples)])
        judged = (model.transform(_with_features(parts, statistics, seen.share))
                  .withColumn("block_score", F.get(vector_to_array("probability"), F.lit(1))))
    verdict = F.coalesce("rule_verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return judged.select(*[c for c in urls.columns if c not in ("host", "path", "rule", "verdict", "block_score")],
                         "host", "path", "rule", verdict.alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page's URL."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return with_verdict(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")

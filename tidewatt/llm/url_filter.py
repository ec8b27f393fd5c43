"""Allow or block URLs by rule, falling back to gradient-boosted trees on lexical features when no rule matches.

MLlib fits the trees on a bounded sample of the labelled URLs. Each tree is then compiled to a ``CASE`` expression,
so scoring a URL only needs built-in functions.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tidewatt.llm.expressions import index_range, count_occurrences
from tidewatt.llm.rows import stepwise
from tidewatt.llm.url_features import lexical_features, url_suffixes, url_parts
from tidewatt.sources.workspace import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
# Pseudo-count of labelled URLs used to smooth each suffix's block rate towards 0.5.
_SMOOTHING = 10
# Rules are broadcast up to this size. Larger rule sets use a shuffle join, where Spark splits skewed partitions.
BROADCAST_RULE_BYTES = 48 << 20


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        """The rule name reported in the output."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModelSettings:
    """Training settings for the boosted trees. At most ``max_labelled`` URLs are used, sampled by hash."""

    n_trees: int = 20
    max_depth: int = 4
    learning_rate: float = 0.3
    max_labelled: int = 100_000
    seed: int = 1


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    is_bad: Column | None = None,
    settings: UrlModelSettings | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` for each row.

    ``rules`` may be a DataFrame of any size with the fields of :class:`UrlRule`. The longest matching rule wins, with
    ties broken in favour of block rules and then by name. If no rule matches, the URL is blocked when the probability
    exceeds 0.5. The training label is ``is_bad``, falling back to the rule verdict where that is null. If there are no
    labels, the probability is 0.5.

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. Every row is classified, even
    with a null or duplicate id, and URLs are never truncated. Other columns are ignored. Empty input returns an empty
    result.
    """
    label = lit(None) if is_bad is None else is_bad
    urls = pages.select(
        "page_id",
        coalesce("url", lit("")).alias("url"),
        label.cast("int").alias("label"),
    )
    lexical_cols = lexical_features(*map(col, ["url", "host", "path", "query"]))
    suffix_cols = url_suffixes(col("host"), col("path"))
    features = [
        *lexical_cols,
        *(
            f"{suffix}_{stat}"
            for suffix in suffix_cols
            for stat in ("count", "blocked")
        ),
    ]
    with stepwise(pages.sparkSession) as scratch:
        parsed = urls.withColumns(
            url_parts(col("url")) | {"row_no": monotonically_increasing_id()}
        )
        with_features = scratch.store(parsed.withColumns(lexical_cols | suffix_cols))
        with_rules = with_features.join(
            scratch.store(_match_rules(with_features, rules, scratch)), "row_no", "left"
        )
        labelled = with_rules.withColumn(
            "label", coalesce("label", (col("ruling.verdict") == BLOCK).cast("int"))
        )
        with_stats = scratch.store(
            _with_suffix_statistics(scratch.store(labelled), list(suffix_cols), scratch)
        )
        log_odds = _fit_log_odds(
            with_stats, features, settings or UrlModelSettings(), scratch
        )
        scored = with_stats.withColumn("block_probability", 1 / (1 + exp(-log_odds)))
        verdict = coalesce(
            "ruling.verdict",
            when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW),
        )
        result = scored.select(
            "page_id",
            "host",
            "path",
            "ruling.rule",
            verdict.alias("verdict"),
            "block_probability",
        )
        return materialize(result)


def _match_rules(
    urls: DataFrame, rules: Sequence[UrlRule] | DataFrame, scratch: Scratch
) -> DataFrame:
    """Return a ``ruling`` struct with the winning ``rule`` and its ``verdict`` for each ``row_no`` that has a match.

    Each host suffix is joined to the path lengths of its rules, and each path prefix of those lengths is then joined to
    its rule. A URL therefore needs only a few lookups, however many rules there are, even for its own host.
    """
    if not isinstance(rules, DataFrame):
        rules_json = lit(json.dumps(list(map(vars, rules))))
        parsed_rules = from_json(
            rules_json, "array<struct<verdict: string, host: string, path: string>>"
        )
        rules = scratch.spark.range(1, numPartitions=1).select(inline(parsed_rules))
    is_valid = col("verdict").isin(ALLOW, BLOCK) & isnotnull("host") & isnotnull("path")
    n_invalid, max_dots, n_bytes = rules.agg(
        count("*") - count_if(is_valid),
        zeroifnull(F.max(count_occurrences(col("host"), "."))),
        zeroifnull(F.sum(octet_length(concat("host", "path")) + 64)),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules lack a host, a path, or the verdict {ALLOW!r} or {BLOCK!r}"
        )

    grouped_rules = rules.groupBy(
        col("host").alias("ending"), col("path").alias("beginning")
    )
    verdicts = scratch.store(
        grouped_rules.agg(bool_and(col("verdict") == ALLOW).alias("allows"))
    )
    prefix_lengths = scratch.store(
        verdicts.select("ending", length("beginning").alias("n_chars")).distinct()
    )
    if n_bytes <= BROADCAST_RULE_BYTES:
        verdicts = broadcast(verdicts)
        prefix_lengths = broadcast(prefix_lengths)

    n_suffixes = least(count_occurrences(col("host"), "."), lit(max_dots)) + 1
    exploded = urls.select(
        "row_no", "host", "path", explode(index_range(n_suffixes)).alias("n_dots")
    )
    candidates = exploded.withColumn(
        "ending", expr("substring_index(host, '.', -n_dots - 1)")
    ).join(prefix_lengths, "ending")
    matches = candidates.withColumn("beginning", F.left("path", "n_chars")).join(
        verdicts, ["ending", "beginning"]
    )
    rule = concat("ending", "beginning")
    verdict = when(col("allows"), ALLOW).otherwise(BLOCK)
    sort_key = struct(
        (-length(rule)).alias("brevity"),
        "allows",
        rule.alias("rule"),
        verdict.alias("verdict"),
    )
    return matches.groupBy("row_no").agg(F.min(sort_key).alias("ruling"))


def _with_suffix_statistics(
    urls: DataFrame, suffix_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """For each suffix column, add the total URL count and the smoothed block rate among labelled URLs.

    The block rate is an out-of-fold target encoding: URLs are hashed into two folds, and each uses the rate from the
    other fold to avoid label leakage.
    """
    fold = pmod(xxhash64("url"), lit(2))

    def out_of_fold_rate(fold_id: int) -> Column:
        label = when(fold != fold_id, col("label"))
        return (count_if(label == 1) + _SMOOTHING / 2) / (count(label) + _SMOOTHING)

    joined = urls
    for suffix in suffix_cols:
        count_col = f"{suffix}_count"
        rate_col = f"{suffix}_blocked"
        agg_exprs = count("*").alias(count_col), array(
            out_of_fold_rate(0), out_of_fold_rate(1)
        ).alias(rate_col)
        suffix_stats = scratch.store(urls.groupBy(suffix).agg(*agg_exprs))
        joined = joined.join(suffix_stats, suffix).withColumn(
            rate_col, col(rate_col)[fold]
        )
    return joined


def _fit_log_odds(
    urls: DataFrame,
    features: Sequence[str],
    settings: UrlModelSettings,
    scratch: Scratch,
) -> Column:
    """Fit the boosted trees and return the log odds of blocking as a column expression over the features."""
    sample_hash = xxhash64("page_id", "url", lit(settings.seed)).alias("lottery")
    labelled = urls.filter(isnotnull("label")).select(sample_hash, "label", *features)
    sample = scratch.store(
        labelled.orderBy("lottery", "label").limit(settings.max_labelled)
    )
    if sample.isEmpty():
        return lit(0.0)
    classifier = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )
    model = classifier.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            sample
        )
    )
    # MLlib only exposes tree nodes through the saved model data.
    model.save(model_dir := scratch.path())
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in scratch.spark.read.parquet(f"{model_dir}/data").collect()
    }
    return sum(
        2 * weight * _tree_to_case_when(nodes, features, tree_id)
        for tree_id, weight in enumerate(model.treeWeights)
    )


def _tree_to_case_when(
    nodes: Mapping[tuple[int, int], Row],
    features: Sequence[str],
    tree_id: int,
    node_id: int = 0,
) -> Column:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return lit(node.prediction)
    goes_left = (
        col(features[node.split.featureIndex])
        <= node.split.leftCategoriesOrThreshold[0]
    )
    left, right = (
        _tree_to_case_when(nodes, features, tree_id, child)
        for child in (node.leftChild, node.rightChild)
    )
    return when(goes_left, left).otherwise(right)

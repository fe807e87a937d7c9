"""Mine and match association rules that predict a label from token sets. No Python runs on the executors.

A *basket* is the sorted array of a row's distinct tokens, stored in ``held``. An itemset's ``hits`` and
``misses`` count the positive and negative baskets that contain it.

All candidates come from FP-growth. Spark's implementation can't be pruned while it runs, and would enumerate
every subset of a long, repeated basket. Tokens are therefore ranked by descending confidence and split into
small groups, and FP-growth runs iteratively. For each *prefix* itemset, an iteration mines the conditional
baskets of each later group. Only itemsets that are significant improvements become the next prefixes.
"""

from functools import reduce
from math import ceil
from statistics import NormalDist

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize, release
from stakesignal.operators.ordering import with_global_row_number
from stakesignal.session import shuffle_partitions

# Larger groups need fewer iterations but generate more discarded candidates. The size doesn't affect the rules.
GROUP_TOKENS = 6

_CONFIDENCE = "try_divide(hits, hits + misses)"


def mine_rules(
    examples: DataFrame,
    min_support: float,
    min_confidence: float,
    min_hits: int,
    significance: float,
) -> DataFrame:
    """Mine rules (``tokens``, ``confidence``, ``support``, ``anchor``) from the ``held`` and ``positive`` columns.

    The result is materialized. A rule may have any number of tokens and contains no shorter rule. Its hit
    count is at least ``min_hits``, a fraction ``min_support`` of all baskets, and a fraction
    ``min_confidence`` of the baskets that contain it. Its anchor is its rarest token.

    Tokens are added in order of their individual confidence, with ties broken by name. An itemset is only
    extended if its last token was an improvement: it eliminated a miss without losing a hit, or significantly
    raised the confidence in a one-sided test at ``significance`` divided by the number of frequent tokens
    (Bonferroni correction).
    """
    rows = materialize(
        examples.selectExpr(
            "held", "bigint(positive) AS hits", "bigint(NOT positive) AS misses"
        )
    )
    num_baskets = rows.count()
    min_count = max(min_hits, ceil(round(min_support * num_baskets, 6)), 1)
    frequent_tokens = materialize(
        _count_hits_and_misses(
            rows.withColumn("name", F.explode("held")), ["name"], min_count
        )
    )
    vocabulary = materialize(
        with_global_row_number(
            frequent_tokens, [F.expr(_CONFIDENCE).desc(), "name"], "token"
        )
    )
    critical_z = -NormalDist().inv_cdf(significance / max(vocabulary.count(), 1))
    baskets = materialize(_ranked_baskets(rows, vocabulary))

    # Every basket gets the sentinel token 0, so the empty prefix can be looked up like any other.
    prefixes = materialize(
        _count_hits_and_misses(
            rows.withColumn("tokens", F.expr("array(0L)")), ["tokens"], min_count
        )
    )
    release(rows, frequent_tokens)
    is_rule = F.expr(_CONFIDENCE) >= min_confidence
    rule_dfs = [prefixes.limit(0)]
    while (
        candidates := _frequent_extensions(baskets, prefixes, min_count)
    ) is not None:
        itemset_counts = materialize(
            _count_hits_and_misses(
                match_rules(baskets, candidates), ["tokens", "stem_size"], min_count
            )
        )
        children = itemset_counts.withColumn(
            "parent", F.expr("slice(tokens, 1, size(tokens) - 1)")
        )
        parents = prefixes.union(itemset_counts.drop("stem_size")).toDF(
            "parent", "parent_hits", "parent_misses"
        )
        extendable = materialize(
            children.join(parents, "parent")
            .filter(~is_rule & _is_significant_improvement(critical_z))
            .select("tokens")
        )
        reachable = materialize(_filter_reachable_itemsets(itemset_counts, extendable))
        rule_dfs.append(reachable.filter(is_rule))
        prefixes = materialize(reachable.join(extendable, "tokens", "left_semi"))
    release(baskets)

    rules = materialize(
        _itemsets_to_rules(reduce(DataFrame.union, rule_dfs), vocabulary, num_baskets)
    )
    redundant_rules = match_rules(rules.selectExpr("tokens AS held"), rules).filter(
        "size(tokens) < size(held)"
    )
    return materialize(
        rules.join(redundant_rules.selectExpr("held AS tokens"), "tokens", "left_anti")
    )


def match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of its ``held`` array.

    The rules act as an inverted index: each is indexed only by its anchor, so a common token
    matches few of them.
    """
    candidates = lookup_join(
        rows.withColumn("anchor", F.explode("held")), rules, ["anchor"]
    )
    return candidates.filter(F.size(F.array_except("tokens", "held")) == 0)


def _count_hits_and_misses(
    rows: DataFrame, keys: list[str], min_count: int = 0
) -> DataFrame:
    """Sum ``hits`` and ``misses`` by key, keeping keys with at least ``min_count`` hits."""
    counts = rows.groupBy(keys).agg(
        F.sum("hits").alias("hits"), F.sum("misses").alias("misses")
    )
    return counts.filter(F.col("hits") >= min_count)


def _ranked_baskets(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode baskets as frequent-token ranks and deduplicate them. Dropping rare tokens makes many identical."""
    distinct_baskets = _count_hits_and_misses(rows, ["held"]).selectExpr(
        "unhex(md5(to_json(held))) AS basket", "hits", "misses", "held"
    )
    tokens = distinct_baskets.selectExpr(
        "struct(basket, hits, misses) AS own", "explode(held) AS name"
    )
    ranked = lookup_join(tokens, vocabulary, ["name"]).groupBy("own")
    ranked = ranked.agg(
        F.expr("sort_array(array_append(collect_list(token), 0L)) AS held")
    )
    return _count_hits_and_misses(ranked.select("held", "own.*"), ["held"])


def _frequent_extensions(
    baskets: DataFrame, prefixes: DataFrame, min_count: int
) -> DataFrame | None:
    """Extend each prefix with each later group's FP-growth itemsets. Return None if nothing is left to mine."""

    def group_expr(token: str) -> str:
        return f"({token} + {GROUP_TOKENS - 1}) div {GROUP_TOKENS}"

    anchor = F.expr("coalesce(get(tokens, 1), 0L)")
    matched_baskets = match_rules(
        baskets.filter("hits > 0"),
        materialize(prefixes.select("tokens", anchor.alias("anchor"))),
    )
    # Each item encodes both its prefix and its token, so a single FP-growth run covers all prefixes.
    items_expr = f"transform(filter(held, t -> {group_expr('t')} = part), t -> array_join(array_append(tokens, t), ' ')) AS items"
    conditional_baskets = materialize(
        matched_baskets.withColumn(
            "part",
            F.expr(f"explode(array_distinct(transform(held, t -> {group_expr('t')})))"),
        )
        .filter(f"part > {group_expr('array_max(tokens)')}")
        .groupBy(F.expr(items_expr))
        .agg(F.expr(f"least(sum(hits), {min_count}) AS copies"))
    )
    # FP-growth takes no weights, so baskets are replicated. Copies beyond min_count add no frequent itemsets.
    num_transactions = conditional_baskets.agg(F.sum("copies")).first()[0] or 0
    if num_transactions < min_count:
        return None
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_transactions,
        numPartitions=shuffle_partitions(baskets.sparkSession),
    )
    itemsets = fp_growth.fit(
        conditional_baskets.selectExpr("items", "explode(sequence(1, copies))")
    ).freqItemsets
    tokens_expr = "sort_array(array_distinct(CAST(split(array_join(items, ' '), ' ') AS array<bigint>)))"
    itemsets = itemsets.withColumn("tokens", F.expr(tokens_expr)).selectExpr(
        "tokens", "size(tokens) - size(items) AS stem_size"
    )
    return materialize(itemsets.withColumn("anchor", anchor).hint("rebalance"))


def _is_significant_improvement(critical_z: float) -> Column:
    """Test whether an itemset improves on its parent, by a z-test on the 2x2 table of the parent's baskets."""
    hits, misses, parent_hits, parent_misses = (
        F.col(name).cast("double")
        for name in ("hits", "misses", "parent_hits", "parent_misses")
    )
    total = hits + misses
    parent_total = parent_hits + parent_misses
    variance = (
        total * (parent_total - total) * parent_hits * parent_misses / parent_total
    )
    z_score = F.try_divide(
        hits * parent_misses - misses * parent_hits, F.sqrt(variance)
    )
    return ((hits == parent_hits) & (misses < parent_misses)) | (z_score >= critical_z)


def _filter_reachable_itemsets(
    itemset_counts: DataFrame, extendable: DataFrame
) -> DataFrame:
    """Keep an itemset only if every intermediate itemset between its prefix and itself is extendable."""
    intermediates = itemset_counts.selectExpr(
        "tokens AS goal", "explode(sequence(stem_size + 1, size(tokens))) AS length"
    )
    intermediates = intermediates.filter("length < size(goal)").withColumn(
        "tokens", F.expr("slice(goal, 1, length)")
    )
    unreachable = intermediates.join(extendable, "tokens", "left_anti").selectExpr(
        "goal AS tokens"
    )
    return itemset_counts.join(unreachable, "tokens", "left_anti").drop("stem_size")


def _itemsets_to_rules(
    itemsets: DataFrame, vocabulary: DataFrame, num_baskets: int
) -> DataFrame:
    metric_exprs = (
        f"{_CONFIDENCE} AS confidence",
        f"try_divide(hits, {num_baskets}) AS support",
    )
    rule_tokens = itemsets.selectExpr(
        "tokens AS ranks", *metric_exprs, "explode(tokens) AS token"
    )
    rule_tokens = lookup_join(rule_tokens, vocabulary, ["token"])
    rules = rule_tokens.groupBy("ranks", "confidence", "support").agg(
        F.sort_array(F.collect_list("name")).alias("tokens"),
        F.expr("min(struct(hits + misses, name)).name AS anchor"),
    )
    return rules.select("tokens", "confidence", "support", "anchor")

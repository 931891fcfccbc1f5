"""Resample a corpus to target weights by allocating a token budget over a tree of domains, languages and sources.

A node's budget is split among its children by weight. A child's capacity is its subtree's token count times
`max_epochs`. Any shortfall is redistributed to its siblings, and moves up the tree only if they are all at capacity.
Each leaf iterates over its documents in a different seeded order per epoch and selects the shortest prefix that
meets its budget.

That prefix consists of some full epochs plus every document up to a sample key cutoff in the next epoch. The plan
therefore has one row per leaf and can be applied without a sort. Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_element_at,
    xxhash64,
)

from ledgerhouse.llm.corpus import document_key, read_table
from ledgerhouse.operators.skew import regroupable
from ledgerhouse.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")

_SAMPLE_KEY_BITS = 62


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a mixture.

    weights: node weights relative to siblings, looked up by path ('web/en'), then by name ('en'). Zero excludes a node.
    domains: mapping from source to domain; unmapped sources use `default_domain`.
    budget_tokens: the size of the mixture in tokens. Defaults to the fraction `budget_share` of the corpus.
    max_epochs: the maximum number of times a document may appear.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_weight: float = 1.0
    default_domain: str = "web"
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        numbers = [
            *self.weights.values(),
            self.default_weight,
            self.budget_tokens or 0,
            self.budget_share,
        ]
        if self.max_epochs < 1 or not all(0 <= number < math.inf for number in numbers):
            raise ValueError(
                "weights and budgets must be finite and not negative, and there must be an epoch"
            )

    def path(self, documents: DataFrame) -> Column:
        """Return each document's leaf path as an array of its domain, language and source."""
        lang = documents["lang"].cast("string")
        source = documents["source"].cast("string")
        return array(
            coalesce(_lookup(self.domains, source, "string"), lit(self.default_domain)),
            lang,
            source,
        )

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at the given 1-based depth of the `path` column."""
        keys = array_join(F.slice("path", 1, depth), "/", ""), element_at("path", depth)
        return coalesce(
            *(_lookup(self.weights, key, "double") for key in keys),
            lit(float(self.default_weight)),
        )


def _lookup(mapping: Mapping[str, object], key: Column, value_type: str) -> Column:
    entries = (
        column
        for name, value in mapping.items()
        for column in (lit(name), lit(value).cast(value_type))
    )
    return try_element_at(create_map(*entries).cast(f"map<string, {value_type}>"), key)


# The corpus mixture upsamples curated domains and lower-resource languages.
CORPUS_MIXTURE_CONFIG = MixtureConfig(
    weights={
        "web": 5,
        "books": 3,
        "forums": 2,
        "en": 10,
        "de": 3.5,
        "fr": 3.5,
        "es": 3,
    },
    domains={
        f"src{number}": "books" if number < 16 else "forums" for number in range(10, 20)
    },
    max_epochs=2,
    seed=42,
)


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Compute each `node`'s `budget` from its `weight`, its `capacity` and the tokens `available` to its `parent`.

    Children are ordered by capacity per unit of weight. A child is capped (`short`) if its share of the budget left
    by earlier children reaches its capacity. The others split the remainder by weight. Rounding their running total
    keeps the sum exact.
    """
    sibling_window = "OVER (PARTITION BY parent)"
    window_spec = "PARTITION BY parent ORDER BY capacity / weight, node"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    reverse_window = "OVER (PARTITION BY parent ORDER BY capacity / weight DESC, node DESC ROWS UNBOUNDED PRECEDING)"
    remaining_budget = f"available - (sum(capacity) {running_window} - capacity)"
    return (
        children.selectExpr(
            "*",
            f"capacity * sum(weight) {reverse_window} <= ({remaining_budget}) * weight AS short",
        )
        .selectExpr(
            "*",
            f"available - sum(if(short, capacity, 0)) {sibling_window} AS rest",
            f"sum(if(short, 0, weight)) {running_window} AS weight_so_far",
        )
        .selectExpr(
            "*",
            f"bigint(round(rest * try_divide(weight_so_far, max(weight_so_far) {sibling_window}))) AS given",
        )
        .selectExpr("*", f"given - lag(given, 1, 0) OVER ({window_spec}) AS share")
        .selectExpr("node", "if(short, capacity, least(capacity, share)) AS budget")
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a `budget` to each leaf (path, n_tokens). The total is below target only if all leaves are at capacity."""
    depths = range(1, len(LEVELS) + 1)
    eligible_leaves = leaves.filter(least(*map(config.weight, depths)) > 0).filter(
        "n_tokens > 0"
    )
    total_budget = (
        f"round(sum(n_tokens) * {config.budget_share}D)"
        if config.budget_tokens is None
        else config.budget_tokens
    )
    budgets = leaves.groupBy(expr("slice(path, 1, 0) AS node")).agg(
        expr(f"bigint({total_budget}) AS budget")
    )
    for depth in depths:
        children = (
            eligible_leaves.groupBy(
                F.slice("path", 1, depth).alias("node"),
                config.weight(depth).alias("weight"),
            )
            .agg((F.sum("n_tokens") * config.max_epochs).alias("capacity"))
            .withColumn("parent", F.slice("node", 1, depth - 1))
        )
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "available"), "parent")
        )
    return leaves.join(budgets.toDF("path", "budget"), "path", "left").fillna(
        {"budget": 0}
    )


def _sample_key(config: MixtureConfig, epoch: Column, key: Column) -> Column:
    """Return the seeded hash that determines a document's sampling order within an epoch."""
    return shiftrightunsigned(
        xxhash64(lit(config.seed), epoch, key), 64 - _SAMPLE_KEY_BITS
    )


def _find_token_cutoff(rows: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's `order_col` value at which the running total of `n_tokens` reaches `wanted`.

    In the result, `wanted` is the number of tokens still needed from the rows with that value.
    """
    return (
        regroupable(rows, "path")
        .groupBy("path", "wanted", order_col)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "wanted",
            expr(
                f"wanted + n_tokens - sum(n_tokens) OVER (PARTITION BY path ORDER BY {order_col})"
            ),
        )
        .filter("wanted BETWEEN 1 AND n_tokens")
        .select("path", order_col, "wanted")
    )


def _find_sample_key_cutoffs(
    sizes: DataFrame, leaves: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find the sample key (`draw`) of the last selected document for each leaf with a partial epoch.

    For a leaf with n documents, the sample keys are split into about sqrt(n) buckets and only the bucket containing
    the cutoff is searched. This limits each window partition to about sqrt(n) rows.
    """
    partial_leaves = leaves.filter("wanted > 0").select(
        "path", "n_docs", "full_epochs", "wanted"
    )
    bucketed = (
        sizes.join(partial_leaves, "path")
        .withColumn("draw", _sample_key(config, col("full_epochs"), col("key")))
        .withColumn(
            "bucket", expr(f"draw div ({1 << _SAMPLE_KEY_BITS} div ceil(sqrt(n_docs)))")
        )
    )
    cutoff_buckets = materialize(_find_token_cutoff(bucketed, "bucket"))
    return _find_token_cutoff(
        regroupable(bucketed.drop("wanted"), "path").join(
            cutoff_buckets, ["path", "bucket"]
        ),
        "draw",
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan computed from a `MixtureConfig` for a specific corpus.

    sizes: one row per document, with its `key`, leaf `path` and `n_tokens`.
    plan: one row per leaf, with its `path`, `n_docs`, `n_tokens`, `budget`, `full_epochs` and `last_draw`, the
        sample key cutoff for the final partial epoch.
    """

    recipe: MixtureConfig
    sizes: DataFrame
    plan: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        config: MixtureConfig,
        token_count: Column | None = None,
    ) -> Mixture:
        """Build a plan from `doc_id`, `text`, `lang` and `source`. `token_count` defaults to each row's word count.

        A null language or source forms its own node with the default weight. Null or empty text has zero tokens and
        is sampled normally, unless its whole leaf has zero tokens. Duplicate rows all count towards the budget and
        are selected or dropped together. A null id is treated like any other id. Other columns are ignored, and
        empty input produces an empty mixture. Text is never truncated, so a leaf may exceed its budget by less than
        the size of its last document.
        """
        token_count = (
            regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
            if token_count is None
            else token_count
        )
        sizes = materialize(
            documents.select(
                document_key(documents).alias("key"),
                config.path(documents).alias("path"),
                greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
            )
        )
        totals = sizes.groupBy("path").agg(
            expr("count(*) AS n_docs"), expr("sum(n_tokens) AS n_tokens")
        )
        leaves = materialize(
            allocate_leaf_budgets(materialize(totals), config).selectExpr(
                "*",
                "budget div greatest(n_tokens, 1) AS full_epochs",
                "budget % greatest(n_tokens, 1) AS wanted",
            )
        )
        cutoffs = _find_sample_key_cutoffs(sizes, leaves, config).selectExpr(
            "path", "draw AS last_draw"
        )
        return cls(
            config,
            sizes,
            materialize(leaves.drop("wanted").join(cutoffs, "path", "left")),
        )

    def _with_epochs(
        self, rows: DataFrame, key: Column, path: Column, *columns: Column
    ) -> DataFrame:
        full_epochs = self.plan["full_epochs"]
        in_last_epoch = (
            _sample_key(self.recipe, full_epochs, key) <= self.plan["last_draw"]
        ).eqNullSafe(True)
        n_epochs = full_epochs + in_last_epoch.cast("long")
        selected = rows.join(self.plan, path == self.plan["path"]).filter(n_epochs > 0)
        return selected.select(
            *columns, explode(sequence(lit(0), n_epochs.cast("int") - 1)).alias("epoch")
        )

    def selection(self) -> DataFrame:
        """Return one row per selected document and 0-based `epoch`, with its leaf, `n_tokens` and `leaf_budget`."""
        key = self.sizes["key"]
        path = self.sizes["path"]
        n_tokens = self.sizes["n_tokens"]
        levels = (path[depth].alias(name) for depth, name in enumerate(LEVELS))
        columns = (
            key["doc_id"].alias("doc_id"),
            *levels,
            n_tokens,
            self.plan["budget"].alias("leaf_budget"),
        )
        return self._with_epochs(self.sizes, key, path, *columns)

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the selected documents with their original columns, repeated once per epoch that includes them."""
        row = struct(*(documents[f"`{name}`"] for name in documents.columns)).alias(
            "row"
        )
        return self._with_epochs(
            documents, document_key(documents), self.recipe.path(documents), row
        ).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus mixture, with one row per selected document and epoch."""
    return Mixture.of(
        read_table(spark, data_dir, "documents"), CORPUS_MIXTURE_CONFIG
    ).selection()

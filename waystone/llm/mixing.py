"""Mixing a corpus to target weights by hierarchical budgeting, with built-in functions only.

Documents lie in the leaves of a tree such as domain, language, source. The token budget flows down from
the root. Each node divides its budget among its children by weight, and what a child cannot supply goes to its
siblings. Only what the whole family cannot supply is left to the families further up.

A leaf then reads its documents epoch after epoch, each epoch in its own seeded order, until its budget is met.
Where that prefix ends is found from sums over ranges of the order, so no leaf is ever sorted or held by one task.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from waystone.llm.tables import unwrap_rows, wrap_rows
from waystone.operators.skew import column_salted_join
from waystone.sources.scratch import release_staged, staged, stage_with_metrics

# A table with a row per leaf is broadcast if it is measured to be no larger than this, and joined otherwise.
MAX_BROADCAST_BYTES = 16 * 1024**2
_LEAF_ROW_BYTES = 128


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree: the nodes are the values of `column`, and siblings share by their `weights`.

    With `groups`, the nodes are the groups that it assigns the values to, and all other values form the node
    `other_group`. A node without a weight, such as null, has `default_weight`. A weight of 0 leaves a node out.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    groups: Mapping[str, str] | None = None
    other_group: str = "other"

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights must not be negative")

    def node(self) -> Column:
        """The name of a document's node."""
        value = col(self.column).cast("string")
        return (
            value
            if self.groups is None
            else _map_lookup(value, self.groups, self.other_group)
        )

    def weight(self, node: Column) -> Column:
        """The weight of a node of that name."""
        return _map_lookup(node, self.weights, self.default_weight).cast("double")


@dataclass(frozen=True)
class Recipe:
    """What to mix: `total_tokens`, or else `share` times the tokens at hand, in at most `max_epochs` epochs."""

    levels: Sequence[MixLevel]
    share: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level, at least one epoch and a budget that is not negative"
            )

    @classmethod
    def from_json(cls, text: str) -> Recipe:
        """A recipe from a JSON object with its fields, in which each of the `levels` has those of a `Level`."""
        fields = json.loads(text)
        return cls(
            **fields
            | {"levels": tuple(MixLevel(**level) for level in fields["levels"])}
        )


def estimate_token_count(text: Column) -> Column:
    """A stand-in for a token count: the words between ASCII white space, and one end token."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)) + 1


def mix_sources(
    documents: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """The selected documents, once for each epoch that they are selected in.

    Adds the `leaf` (its nodes' names), the `leaf_budget`, `n_tokens`, the `epoch` from 0 and the `draw` that orders
    that epoch, replacing columns of those names. Each leaf gives the shortest prefix that meets its budget, so
    documents stay whole, however long. If the corpus cannot supply the total, all of it is used `max_epochs` times.
    The selection depends on ids, sizes and the seed, and not on partitioning.

    `tokens` defaults to the `word_tokens` of `text`, so a null or empty text has one. A null or negative count
    is 0. A null in a level's column names a node like any other value. A leaf's rows of one `doc_id`, null
    included, tie in every order: each counts, and they are taken or left together. No rows give no rows.
    """
    tokens = greatest(
        estimate_token_count(col("text")) if tokens is None else tokens, lit(0)
    ).cast("bigint")
    leaf = array(*(level.node() for level in recipe.levels))
    rows = wrap_rows(documents, leaf=leaf, doc_id=col("doc_id"), tokens=tokens)

    sizes = staged(rows.drop("row"))
    leaves, measured = stage_with_metrics(
        sizes.groupBy("leaf").agg(
            F.sum("tokens").alias("supply"), count("tokens").alias("documents")
        ),
        size=F.sum(octet_length(array_join("leaf", "")) + _LEAF_ROW_BYTES),
    )

    def joined(table: DataFrame, per_leaf: DataFrame) -> DataFrame:
        if (measured["size"] or 0) <= MAX_BROADCAST_BYTES:
            return table.join(broadcast(per_leaf), "leaf")
        return column_salted_join(table, per_leaf, ["leaf"], "doc_id")

    def draw(epoch: str) -> Column:
        return xxhash64(lit(recipe.seed).cast("bigint"), epoch, "doc_id")

    budgets = leaves.join(leaf_budgets(leaves, recipe), "leaf").filter("budget > 0")
    plans = staged(
        budgets.selectExpr(
            "*", "budget div supply AS whole_epochs", "budget % supply AS rest"
        )
    )
    last_epoch = joined(sizes, plans.filter("rest > 0")).withColumn(
        "draw", draw("whole_epochs")
    )
    plans = staged(plans.join(_sampling_cutoffs(last_epoch), "leaf", "left"))
    release_staged(sizes)

    epochs = col("whole_epochs") + when(
        draw("whole_epochs") <= col("last_draw"), 1
    ).otherwise(0)
    selected = (
        joined(rows, plans)
        .filter(epochs > 0)
        .withColumn("epoch", explode(sequence(lit(0), epochs - 1)))
    )
    results = {
        "leaf": "leaf",
        "leaf_budget": "budget",
        "n_tokens": "tokens",
        "epoch": "epoch",
    }
    return unwrap_rows(
        selected,
        **{name: col(column) for name, column in results.items()},
        draw=draw("epoch"),
    )


def leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """The `budget` of each `leaf` that has a weight, given the tokens it can `supply` per epoch.

    Budgets are whole numbers and add up to the total exactly, if the leaves can supply it.
    """
    weights = [
        level.weight(col("leaf")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    is_wanted = array_min(array(*weights)) > 0
    capacity = F.sum(when(is_wanted, col("supply") * recipe.max_epochs))
    wish = (
        F.round(F.sum("supply") * recipe.share)
        if recipe.total_tokens is None
        else lit(recipe.total_tokens)
    )

    def nodes(rows: DataFrame, depth: int, *totals: Column) -> DataFrame:
        return rows.groupBy(F.slice("leaf", 1, depth).alias("leaf")).agg(*totals)

    budgets = nodes(leaves, 0, least(wish.cast("bigint"), capacity).alias("budget"))
    for depth, weight in enumerate(weights):
        children = nodes(
            leaves.filter(is_wanted), depth + 1, capacity.alias("capacity")
        )
        children = children.withColumns(
            {"parent": F.slice("leaf", 1, depth), "weight": weight}
        )
        budgets = _allocate_budgets(
            children.join(budgets.toDF("parent", "parent_budget"), "parent")
        )
    return budgets


def _allocate_budgets(children: DataFrame) -> DataFrame:
    """Water-filling: siblings get tokens at one rate per unit of weight, each up to its capacity.

    Taken in the order in which they run dry, each sibling proposes the rate at which it and those after it would
    use up what those before it leave. The highest proposal is the one that uses up the budget.
    """
    family = Window.partitionBy("parent")
    driest_first = family.orderBy(col("capacity") / col("weight"), "leaf")
    so_far = driest_first.rowsBetween(Window.unboundedPreceding, 0)
    wettest_first = family.orderBy(
        (col("capacity") / col("weight")).desc(), desc("leaf")
    )
    left_over = col("parent_budget") - F.sum("capacity").over(so_far) + col("capacity")
    return (
        children.withColumn("proposal", left_over / F.sum("weight").over(wettest_first))
        .withColumn(
            "share", least("capacity", F.max("proposal").over(family) * col("weight"))
        )
        .withColumn("reached", F.round(F.sum("share").over(so_far)).cast("bigint"))
        .select(
            "leaf",
            (col("reached") - lag("reached", default=0).over(driest_first)).alias(
                "budget"
            ),
        )
    )


def _sampling_cutoffs(epoch: DataFrame) -> DataFrame:
    """For each `leaf`, the `last_draw` at which its tokens, summed by ascending `draw`, reach its `rest`.

    A leaf of n documents is cut into √n ranges of draws. Their sums tell in which range the prefix ends, and
    only that range's √n documents are put in order.
    """
    ranged = epoch.withColumn(
        "range", floor((col("draw") / 2.0**64 + 0.5) * sqrt("documents"))
    )

    def reaching(rows: DataFrame, step: str) -> DataFrame:
        """The one step of each leaf that reaches `rest`, with what is still missing when it begins."""
        steps = rows.groupBy("leaf", "rest", step).agg(F.sum("tokens").alias("tokens"))
        before = F.sum("tokens").over(Window.partitionBy("leaf").orderBy(step)) - col(
            "tokens"
        )
        return (
            steps.withColumn("rest", col("rest") - before)
            .filter("rest BETWEEN 1 AND tokens")
            .drop("tokens")
        )

    last_range = ranged.drop("rest").join(reaching(ranged, "range"), ["leaf", "range"])
    return reaching(last_range, "draw").selectExpr("leaf", "draw AS last_draw")


def _map_lookup(key: Column, values: Mapping[str, object], default: object) -> Column:
    if not values:
        return lit(default)
    return coalesce(
        try_element_at(create_map(*map(lit, chain(*values.items()))), key), lit(default)
    )

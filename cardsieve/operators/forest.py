"""Random forest inference using a Spark SQL expression built from a node table.

Typical trees become nested IFs, which Spark compiles to JVM code. Deeper trees, and those beyond the first few
hundred, are traversed using node arrays instead, which reaches the same leaves and keeps the query plan small.
Either way, scoring is a projection with no shuffle, Python worker or feature vector, in both batch and streaming.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.schemas import FEATURES, FOREST_NODES_SCHEMA

_MAX_NESTED_DEPTH = 6
_MAX_NESTED_TREES = 200


@dataclass(frozen=True)
class Node:
    """One row of a node table. Feature values at or below the threshold take the left branch."""

    node_id: int
    tree_id: int
    node_depth: int
    feature_index: int
    threshold: float
    left_id: int
    right_id: int
    legit_count: float
    fraud_count: float

    @property
    def is_leaf(self) -> bool:
        return self.feature_index < 0

    @property
    def fraud_share(self) -> float:
        return self.fraud_count / (self.legit_count + self.fraud_count)


class Forest:
    """A random forest that scores each row as the mean fraud probability of the leaves it reaches."""

    def __init__(self, nodes: Iterable[Node], features: Sequence[str] = FEATURES):
        self.inputs = tuple(features)
        self._nodes = {node.node_id: node for node in nodes}
        self._roots = sorted(
            (n for n in self._nodes.values() if n.node_depth == 0),
            key=lambda n: n.tree_id,
        )
        if not self._roots:
            raise ValueError("the node table holds no tree")
        deep_tree_ids = {
            node.tree_id
            for node in self._nodes.values()
            if node.node_depth > _MAX_NESTED_DEPTH
        }
        self._nested = [
            root for root in self._roots if root.tree_id not in deep_tree_ids
        ][:_MAX_NESTED_TREES]
        nested_tree_ids = {root.tree_id for root in self._nested}
        self._walked = [
            node
            for _, node in sorted(self._nodes.items())
            if node.tree_id not in nested_tree_ids
        ]

    @classmethod
    def from_table(cls, nodes: DataFrame, features: Sequence[str] = FEATURES) -> Forest:
        """Load a forest by collecting its node table, whose size depends on the model, not the data volume."""
        return cls(
            (Node(*row) for row in nodes.select(*FOREST_NODES_SCHEMA.names).collect()),
            features,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the forest as a node table. The format does not support custom features or class weights."""
        counts = [
            count
            for node in self._nodes.values()
            for count in (node.legit_count, node.fraud_count)
        ]
        if self.inputs != FEATURES or any(count % 1 for count in counts):
            raise ValueError(
                "only an unweighted forest on the seven standard features fits a node table"
            )
        arrow_table = pa.Table.from_pylist(
            [vars(node) for node in self._nodes.values()]
        )
        return spark.createDataFrame(arrow_table, FOREST_NODES_SCHEMA)

    @property
    def baseline(self) -> float:
        """The score before any split: the mean fraud probability of the root nodes."""
        return math.fsum(root.fraud_share for root in self._roots) / len(self._roots)

    def score(self, df: DataFrame, name: str = "fraud_probability") -> DataFrame:
        """Add the score as column `name`; null for a row whose features are not all finite."""
        scored_df = self._with_means(df, {name: self._share_sum})
        # The generator blocks predicate pushdown, which would re-evaluate the trees for every filter.
        return scored_df.withColumn(name, F.explode(F.array(name)))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add `baseline` and a `from_<feature>` contribution column per feature, which together sum to the score.

        The change in fraud probability at each split is attributed to the split feature.
        """
        contributions = {}
        for index, feature in enumerate(self.inputs):
            nested_terms = [self._credit_sql(root, index, 0.0) for root in self._nested]
            contributions[f"from_{feature}"] = _sum_sql(
                nested_terms + self._walk_sql(self._credits(index))
            )
        return self._with_means(
            df.withColumn("baseline", F.lit(self.baseline)), contributions
        )

    @cached_property
    def _share_sum(self) -> str:
        probabilities = {node.node_id: node.fraud_share for node in self._walked}
        return _sum_sql(
            [self._share_sql(root) for root in self._nested]
            + self._walk_sql(probabilities)
        )

    def _walk_sql(self, node_values: Mapping[int, float]) -> list[str]:
        """Build a SQL term summing `node_values` at the leaves a row reaches in the array-based trees, if any."""
        if not self._walked:
            return []
        index_by_id = {node.node_id: index for index, node in enumerate(self._walked)}
        roots = _array_sql(
            "int",
            [
                index_by_id[node.node_id]
                for node in self._walked
                if node.node_depth == 0
            ],
        )
        features = _array_sql(
            "int", [max(node.feature_index, 0) for node in self._walked]
        )
        thresholds = _array_sql("double", [node.threshold for node in self._walked])
        children = _array_sql(
            "int",
            [
                index_by_id[child]
                for node in self._walked
                for child in (node.left_id, node.right_id)
            ],
        )
        inputs = ", ".join(map(_feature_column_name, range(len(self.inputs))))
        # A leaf is its own child, so any steps after reaching it are no-ops.
        step = f"(n, _) -> {children}[IF(x[{features}[n]] <= {thresholds}[n], 2 * n, 2 * n + 1)]"
        leaf_index = f"aggregate(array_repeat(0, {max(node.node_depth for node in self._walked)}), root, {step})"
        leaf_value = f"{_array_sql('double', [node_values[node.node_id] for node in self._walked])}[{leaf_index}]"
        total = f"aggregate({roots}, 0D, (total, root) -> total + {leaf_value})"
        return [f"transform(array(array({inputs})), x -> {total})[0]"]

    def _credits(self, feature_index: int) -> dict[int, float]:
        """Return a feature's cumulative contribution along the path to each node of the array-based trees."""
        contributions = {root.node_id: 0.0 for root in self._roots}
        for node in sorted(self._walked, key=lambda node: node.node_depth):
            for child in self._children(node):
                delta = (
                    child.fraud_share - node.fraud_share
                    if node.feature_index == feature_index
                    else 0.0
                )
                contributions[child.node_id] = contributions[node.node_id] + delta
        return contributions

    def _with_means(self, df: DataFrame, sum_exprs: Mapping[str, str]) -> DataFrame:
        # Non-nullable double inputs avoid a cast and a null check at every split.
        inputs = {
            _feature_column_name(index): F.coalesce(
                F.col(feature).cast("double"), F.lit(math.nan)
            )
            for index, feature in enumerate(self.inputs)
        }
        # The lambda also excludes this projection from whole-stage codegen, which would put all trees into one
        # method too large for the JVM to compile. Expression-level codegen splits it into small methods.
        is_finite = F.forall(F.array(*inputs), lambda value: F.abs(value) < math.inf)
        num_trees = F.when(is_finite, float(len(self._roots)))
        means = (
            (F.expr(sql) / num_trees).alias(name) for name, sql in sum_exprs.items()
        )
        return df.withColumns(inputs).select(
            *(name for name in df.columns if name not in sum_exprs), *means
        )

    def _share_sql(self, node: Node) -> str:
        if node.is_leaf:
            return _double_sql(node.fraud_share)
        return self._split_sql(
            node, *(self._share_sql(child) for child in self._children(node))
        )

    def _credit_sql(self, node: Node, feature_index: int, contribution: float) -> str:
        if node.is_leaf:
            return _double_sql(contribution)
        branches = []
        for child in self._children(node):
            delta = (
                child.fraud_share - node.fraud_share
                if node.feature_index == feature_index
                else 0.0
            )
            branches.append(
                self._credit_sql(child, feature_index, contribution + delta)
            )
        return self._split_sql(node, *branches)

    def _split_sql(self, node: Node, left: str, right: str) -> str:
        if left == right:
            return left
        return f"IF({_feature_column_name(node.feature_index)} <= {_double_sql(node.threshold)}, {left}, {right})"

    def _children(self, node: Node) -> tuple[Node, Node]:
        return self._nodes[node.left_id], self._nodes[node.right_id]


def _feature_column_name(feature_index: int) -> str:
    return f"_x{feature_index}"


def _double_sql(value: float) -> str:
    return f"{value!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"


def _array_sql(type_name: str, values: Sequence[float]) -> str:
    return f"from_json('{json.dumps(values)}', 'array<{type_name}>')"


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum in nested groups of ten terms to keep the expression shallow for large forests."""
    while len(terms) > 1:
        terms = [f"({' + '.join(group)})" for group in batched(terms, 10)]
    return terms[0]

"""The trained model and its storage format: a node table saved alongside the preprocessor used in training."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.boosting.trees import Encoding, SplitRule, Tree
from holdfast.errors import DataError
from holdfast.operators.preprocessing import Preprocessor
from holdfast.sources import files
from holdfast.sources.schemas import TREE_NODES
from holdfast.sources.tables import create_local_df


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble keyed by ascending tree number. The probability is the sigmoid of the summed tree outputs."""

    trees: dict[int, Tree]
    preprocessor: Preprocessor

    @classmethod
    def from_nodes(
        cls, nodes: Iterable[Row], preprocessor: Preprocessor
    ) -> BoostedModel:
        trees = defaultdict(lambda: Tree({}, {}))
        for node in nodes:
            tree = trees[node.tree_no]
            if node.feature is None:
                tree.values[node.node_no] = node.split_value
            else:
                tree.rules[node.node_no] = SplitRule(
                    node.feature, node.category, node.split_value, node.missing_left
                )
        return cls(dict(sorted(trees.items())), preprocessor)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> BoostedModel:
        if not is_saved(spark, model_dir):
            raise DataError(f"No finished model is saved at {model_dir}")
        nodes = read_nodes(spark, model_dir).collect()
        return cls.from_nodes(
            nodes, Preprocessor.load(spark, f"{model_dir}/preprocessing.json")
        )

    def save(
        self,
        spark: SparkSession,
        model_dir: str,
        metadata: dict[str, Any] | None = None,
    ) -> None:
        """Save the model to a new directory. The metadata file is written last and acts as the success marker."""
        self.nodes(spark).coalesce(1).write.parquet(f"{model_dir}/nodes")
        self.preprocessor.save(spark, f"{model_dir}/preprocessing.json")
        files.write_json(
            spark,
            f"{model_dir}/metadata.json",
            {"n_trees": len(self.trees), **(metadata or {})},
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        rows = []
        for tree_no, tree in self.trees.items():
            rows += [(tree_no, node_no, *rule) for node_no, rule in tree.rules.items()]
            rows += [
                (tree_no, node_no, None, None, value, False)
                for node_no, value in tree.values.items()
            ]
        return create_local_df(spark, rows, TREE_NODES)

    def first_trees(self, n_trees: int) -> BoostedModel:
        """Return the model truncated to its first ``n_trees`` trees, as if training had stopped there."""
        return replace(self, trees=dict(list(self.trees.items())[:n_trees]))

    def on_standardised_rows(self) -> BoostedModel:
        return replace(self, preprocessor=self.preprocessor.without_scaling())

    def input_struct(self) -> Column:
        return F.struct(*self.preprocessor.inputs())

    def for_tasks(self) -> tuple[list[Tree], Encoding]:
        """Return the trees and encoding that executors need; neither references anything outside this package."""
        return list(self.trees.values()), Encoding(
            self.preprocessor.scaler.statistics, self.preprocessor.vocabulary
        )

    def tested_features(self) -> set[str]:
        return {
            rule.feature for tree in self.trees.values() for rule in tree.rules.values()
        }


def is_saved(spark: SparkSession, model_dir: str) -> bool:
    return files.exists(spark, f"{model_dir}/metadata.json")


def read_nodes(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema(TREE_NODES).parquet(f"{model_dir}/nodes")


def models_from_table(
    nodes_df: DataFrame, preprocessor: Preprocessor
) -> dict[int, BoostedModel]:
    """Build one model per ``model_id`` in a node table, ordered by ascending id."""
    nodes_by_model = defaultdict(list)
    for node in nodes_df.collect():
        nodes_by_model[node.model_id].append(node)
    return {
        model_id: BoostedModel.from_nodes(nodes_by_model[model_id], preprocessor)
        for model_id in sorted(nodes_by_model)
    }

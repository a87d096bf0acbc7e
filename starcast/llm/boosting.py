"""Gradient-boosted tree classifier, trained with MLlib and scored as a single SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.shards import uniform
from starcast.sources.scratch import enable_checkpoints, materialize

_ROWS_PER_TASK = 25_000
_TREES_PER_CHECKPOINT = 25
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by content hash, in a deterministic order."""
    sample_key = uniform(*df.columns, F.lit("sample"))
    candidates_df = df.filter(sample_key * df.count() < 2 * max_rows + 100)
    return materialize(candidates_df.orderBy(sample_key).limit(max_rows), "sample")


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted trees as a SQL template, with ``{0}`` as the placeholder for the features column."""

    sql: str

    def probability(self, features_col: str) -> Column:
        """Return the probability of label 1, given the name of the feature array column."""
        return F.expr(self.sql.format(features_col))


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters."""

    n_trees: int = 12
    max_depth: int = 3
    step: float = 0.3
    min_leaf_rows: int = 3
    seed: int = 42

    def fit(self, train_df: DataFrame) -> TreeEnsemble:
        """Fit a classifier on ``label`` (0 or 1) and ``features`` (an array of doubles).

        With single-class input the model always predicts that class; with empty input, 0.
        """
        n_rows, positive_rate = train_df.agg(F.count("*"), F.avg("label")).first()
        if positive_rate in (None, 0, 1):
            return TreeEnsemble(f"{positive_rate or 0}D")
        enable_checkpoints(train_df.sparkSession)
        vectors_df = train_df.select(
            "label", array_to_vector(F.col("features")).alias("features")
        )
        model = GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.step,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=128,
            seed=self.seed,
            checkpointInterval=_TREES_PER_CHECKPOINT,
        ).fit(vectors_df.repartition(ceil(n_rows / _ROWS_PER_TASK)))
        trees = (
            _tree_to_sql(_TREE_NODE_PATTERN.finditer(tree.toDebugString))
            for tree in model.trees
        )
        margin = " + ".join(
            f"{weight}D * {sql}" for weight, sql in zip(model.treeWeights, trees)
        )
        return TreeEnsemble(f"1 / (1 + exp(-2 * ({margin})))")


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Consume the next subtree from a preorder node iterator and convert it to SQL."""
    feature, threshold, leaf_value = next(nodes).groups()
    if leaf_value:
        return f"{leaf_value}D"
    return f"if({{0}}[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"

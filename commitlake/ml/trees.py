"""Array representation of a fitted random forest's trees, for operations that MLlib scoring does not support."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from commitlake.scratch import new_scratch_path


@dataclass(frozen=True)
class Tree:
    """A decision tree as arrays indexed by node, root first. A row goes left if its feature value is <= threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    # Both children are -1 at a leaf.
    left: np.ndarray
    right: np.ndarray
    # Per node: the training row count, their total weight, and the merge class's fraction of that weight.
    rows: np.ndarray
    weight: np.ndarray
    probability: np.ndarray


def read_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[Tree]:
    """Save the forest and read its trees from the model files. Result size is bounded by tree count and depth."""
    model_path = new_scratch_path(spark, "forest")
    forest.write().session(spark).save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "split.featureIndex AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0d) AS threshold",
            "leftChild AS left",
            "rightChild AS right",
            "rawCount AS rows",
            "impurityStats[0] + impurityStats[1] AS weight",
            "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0d) AS probability",
        )
        .toArrow()
        .to_pandas()
        .set_index(["treeID", "id"])
        .sort_index()
    )
    return [
        Tree(**{name: tree[name].to_numpy() for name in tree})
        for _, tree in nodes.groupby("treeID")
    ]

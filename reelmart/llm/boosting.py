"""Gradient-boosted trees that are trained with Spark ML and compiled to a SQL expression for scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from reelmart.storage.scratch import new_scratch_path


def fit_margin(
    examples: DataFrame,
    features: Sequence[str],
    num_trees: int,
    max_depth: int,
    step_size: float = 0.4,
) -> str:
    """Fit a GBT classifier and return SQL for its margin, computed from the ``features`` fields of a struct ``x``.

    The margin increases with the probability of ``label`` 1. Unlike ``model.transform``, an expression can score
    array elements without exploding the array.
    """
    spark = examples.sparkSession
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=step_size,
        minInstancesPerNode=3,
        seed=0,
    ).fit(vectors)
    # Spark ML exposes the tree nodes through the saved model.
    model_path = new_scratch_path(spark)
    model.save(model_path)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_path}/data").collect()
    }

    def compile_node(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.prediction!r}D"
        split_condition = f"x.{features[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"if({split_condition}, {compile_node(tree_id, node.leftChild)}, {compile_node(tree_id, node.rightChild)})"

    return " + ".join(
        f"{weight!r}D * {compile_node(tree_id, 0)}"
        for tree_id, weight in enumerate(model.treeWeights)
    )

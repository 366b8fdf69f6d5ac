"""Single regression trees on sale prices."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.boosting import learn_binning
from tablelearn.operators.pruning import Tree, pruning_table
from tablelearn.plans.home_linear import FOLDS, PRICE_NOMINAL, PRICE_NUMERIC, train_sales, with_folds
from tablelearn.plans.homes import SEED
from tablelearn.session import scratch_folder

#: Columns are cut at this many values at most; a category keeps this many levels apart.
BINS = 64


def node_rows(tree: Tree, names: list[str]) -> list[tuple]:
    """One row per node: its column, the bins that go left, its children, rows and mean outcome."""
    return [(i, names[tree.feature[i]] if tree.left[i] >= 0 else None,
             [int(b) for b in tree.goes_left[i].nonzero()[0]] if tree.left[i] >= 0 else None,
             tree.left[i] if tree.left[i] >= 0 else None, tree.left[i] + 1 if tree.left[i] >= 0 else None,
             float(tree.rows[i]), float(tree.mean[i])) for i in range(len(tree.left))]


def home_tree_pruning(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """How far a price tree should be cut back: its pruned versions with training and cross-validated error.

    The nodes of the full tree are written under the checkpoint folder; their means
    are differences from the mean price.
    """
    train = with_folds(train_sales(spark, base_dir, seed), seed=seed)
    binning = learn_binning(train, PRICE_NUMERIC, PRICE_NOMINAL, bins=BINS)
    tree, table = pruning_table(train, F.col("sale_price"), binning, FOLDS)
    spark.createDataFrame(node_rows(tree, binning.names), "node int, column_name string, left_bins array<int>, left int, "
                          "right int, n double, mean double") \
        .write.mode("overwrite").parquet(os.path.join(scratch_folder(spark, "price_tree"), "nodes"))
    return spark.createDataFrame(table, "cp double, splits int, rel_error double, cv_error double, cv_se double, chosen boolean")

"""Nearest-neighbour digit jobs: exact k-NN classification, its metrics, and approximate neighbours.

Neighbours come from the blocked k-NN join: training images are the
candidates, test images the queries, distances Euclidean over the 784
pixels. Votes, confusion counts and kappa are plain aggregates over the
neighbour table.
"""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators.medoids import assign_medoids, clara
from tablelearn.operators.neighbours import nearest_neighbours
from tablelearn.session import stage
from tablelearn.sources.digits import accepted_images

DIGITS = list(range(10))


def _points(df: DataFrame) -> DataFrame:
    return df.select(F.col("image_id").alias("id"), F.col("pixels").alias("vec"))


def knn_votes(train: DataFrame, test: DataFrame, k: int) -> DataFrame:
    """Per test image: label, majority digit of its k nearest (ties to the smaller), share and first neighbour."""
    train, test = (stage(df.select("image_id", "label", "pixels"), "digit_points") for df in (train, test))
    nn = stage(nearest_neighbours(_points(test), _points(train), k), "digit_neighbours")
    labels = train.select(F.col("image_id").alias("neighbour_id"), F.col("label").alias("n_label"))
    voted = nn.join(labels, "neighbour_id")
    counts = voted.groupBy("query_id", "n_label").agg(F.count("*").alias("votes"))
    best = counts.groupBy("query_id").agg(F.max(F.struct("votes", (-F.col("n_label")).alias("neg"))).alias("b"))
    first = nn.filter(F.col("rank") == 1).select("query_id", F.col("neighbour_id").alias("nearest_id"))
    out = (test.select(F.col("image_id").alias("query_id"), "label").join(best, "query_id").join(first, "query_id"))
    return out.select(F.col("query_id").alias("image_id"), "label", (-F.col("b.neg")).cast("int").alias("predicted"),
                      (F.col("b.votes") / F.lit(float(k))).alias("share"), "nearest_id")


def digit_knn_classifier(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each accepted test image classified by the majority vote of its k nearest training images."""
    return knn_votes(accepted_images(spark, base_dir, "train"), accepted_images(spark, base_dir, "test"), k)


def classification_metrics(pred: DataFrame) -> DataFrame:
    """Per digit: support, predicted count, true positives, sensitivity, specificity, balanced accuracy;
    overall accuracy and Cohen's kappa on every row. A ratio over zero is null."""
    spark = pred.sparkSession
    digits = spark.createDataFrame([(d,) for d in DIGITS], "digit int")
    support = pred.groupBy(F.col("label").alias("digit")).agg(F.count("*").alias("support"))
    predicted = pred.groupBy(F.col("predicted").alias("digit")).agg(F.count("*").alias("predicted_n"))
    hits = pred.filter(F.col("label") == F.col("predicted")).groupBy(F.col("label").alias("digit")) \
        .agg(F.count("*").alias("true_pos"))
    totals = pred.agg(F.count("*").alias("n"), F.sum((F.col("label") == F.col("predicted")).cast("long")).alias("hit"))
    t = digits.join(support, "digit", "left").join(predicted, "digit", "left").join(hits, "digit", "left") \
        .na.fill(0, ["support", "predicted_n", "true_pos"]).crossJoin(F.broadcast(totals))
    # Ten digits x one totals row: the cross join is a constant-size broadcast.
    neg = F.col("n") - F.col("support")
    tn = F.col("n") - F.col("support") - F.col("predicted_n") + F.col("true_pos")
    sens = F.when(F.col("support") > 0, F.col("true_pos") / F.col("support"))
    spec = F.when(neg > 0, tn / neg)
    # Ten rows: a whole-table window is a constant-size sort.
    chance = F.sum(F.col("support") * F.col("predicted_n")).over(Window.partitionBy()) / (F.col("n") * F.col("n"))
    acc = F.col("hit") / F.col("n")
    return t.select(F.col("digit").cast("int"), F.col("support").cast("long"), F.col("predicted_n").cast("long"),
                    F.col("true_pos").cast("long"), sens.alias("sensitivity"), spec.alias("specificity"),
                    ((sens + spec) / 2).alias("balanced_accuracy"), acc.alias("accuracy"),
                    F.when(chance < 1, (acc - chance) / (1 - chance)).alias("kappa"))


def digit_knn_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion-based metrics of the 5-nearest-neighbour classifier on the test images."""
    return classification_metrics(digit_knn_classifier(spark, base_dir, 5))


def digit_neighbours_approx(spark: SparkSession, base_dir: str, k: int = 10, components: int = 40,
                            widen: int = 4) -> DataFrame:
    """Approximate k nearest training images per test image, with exact distances for the pairs returned.

    Images are projected on the leading principal components of the
    training pixels (``pyspark.ml`` PCA: a 784 x 784 covariance summed over
    the executors and decomposed once; the projection is a matrix-vector
    product per row in the JVM); the blocked
    k-NN join finds ``widen * k`` candidates per query in that small space,
    about 20 times cheaper than in pixel space. Projection never lengthens a
    distance, so true neighbours rank high among the candidates; the
    candidates are then re-ranked by their exact pixel distance, computed
    in the JVM.
    """
    train, test = (stage(accepted_images(spark, base_dir, split).select("image_id", "pixels"), "digit_points")
                   for split in ("train", "test"))
    pca = PCA(k=components, inputCol="features", outputCol="scores").fit(
        train.select(array_to_vector("pixels").alias("features")))

    def project(df):
        scored = pca.transform(df.select("image_id", array_to_vector("pixels").alias("features")))
        return stage(scored.select(F.col("image_id").alias("id"), vector_to_array("scores").alias("vec")), "digit_scores")

    cand = nearest_neighbours(project(test), project(train), widen * k)
    pairs = (cand.select("query_id", "neighbour_id")
             .join(test.select(F.col("image_id").alias("query_id"), F.col("pixels").alias("qp")), "query_id")
             .join(train.select(F.col("image_id").alias("neighbour_id"), F.col("pixels").alias("cp")),
                   "neighbour_id"))
    exact = F.sqrt(F.aggregate(F.zip_with("qp", "cp", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                               lambda s, x: s + x))
    scored = pairs.select("query_id", "neighbour_id", exact.alias("distance"))
    w = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("query_id").alias("image_id"), F.col("rank").cast("int"), "neighbour_id", "distance")


def recall_against_exact(approx: DataFrame, exact: DataFrame) -> float:
    """Mean share of returned neighbours that are among the exact ones, over queries."""
    hit = approx.join(exact.select(F.col("query_id").alias("image_id"), "neighbour_id").withColumn("ok", F.lit(1)),
                      ["image_id", "neighbour_id"], "left")
    per = hit.groupBy("image_id").agg(F.avg(F.coalesce("ok", F.lit(0))).alias("r"))
    return float(per.agg(F.avg("r")).first()[0] or np.nan)


def digit_medoids(spark: SparkSession, base_dir: str, k: int = 10, samples: int = 5, sample_size: int = 400,
                  seed: int = 123) -> DataFrame:
    """Ten medoid images searched on samples and costed on all training images; each image's nearest medoid."""
    points = _points(accepted_images(spark, base_dir, "train")).persist()
    ids, _ = clara(points, k, samples=samples, sample_size=sample_size, seed=seed)
    return assign_medoids(points, ids).select(F.col("id").alias("image_id"), "medoid_id", "distance")

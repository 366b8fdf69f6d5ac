"""Low-rank views of the basket matrix: rank-8 factors and reconstruction anomaly scores.

Both need only the 42 x 42 cross-product of the standardized basket matrix,
summed over the executors in one pass, plus a distributed projection of
each basket with a small literal matrix. For archetypes Y the best scores
are X = Z Y'(Y Y')^-1, so an alternating-least-squares step, and its loss,
depend on Z'Z alone: the factorization iterates on the driver with 42 x 42
matrices and exact losses, whatever the number of baskets.
"""

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.penalized import fold_moments, total
from tablelearn.operators.ranking import rank_by_value
from tablelearn.plans.baskets import basket_matrix
from tablelearn.session import scratch_folder
from tablelearn.sources.baskets import products_in_order

RANK = 8
SEED = 123


def standardized_columns(matrix: DataFrame, names: list[str]):
    """(z expressions, means, sds, n): centred columns scaled by sample SD; a constant column is only centred."""
    row = matrix.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m_{c}") for c in names],
                     *[F.stddev_samp(c).alias(f"s_{c}") for c in names]).first()
    means = np.array([row[f"m_{c}"] for c in names], dtype=float)
    sds = np.array([row[f"s_{c}"] if row[f"s_{c}"] else 0.0 for c in names], dtype=float)
    z = [(F.col(c) - F.lit(float(m))) / F.lit(float(s) if s > 0 else 1.0) for c, m, s in zip(names, means, sds)]
    return z, means, sds, int(row["n"])


def cross_product(matrix: DataFrame, z) -> np.ndarray:
    """Z'Z of the standardized columns (one pass, partial sums per task)."""
    moments, shift, _ = fold_moments(matrix, z, F.lit(0.0))
    m = total(moments)
    # Undo the shift: sum (z)(z)' from sums of (z - shift).
    return m.sxx + np.outer(m.sx, shift) + np.outer(shift, m.sx) + m.n * np.outer(shift, shift)


def als_on_gram(C: np.ndarray, rank: int, seed: int = SEED, max_iter: int = 5000, tol: float = 1e-12):
    """Alternating least squares for Z ~ X Y from C = Z'Z; returns (Y, loss per iteration)."""
    rng = np.random.default_rng(seed)
    Y = rng.normal(size=(rank, C.shape[0]))
    trace = float(np.trace(C))
    losses = []
    for _ in range(max_iter):
        P = Y.T @ np.linalg.pinv(Y @ Y.T)          # X = Z P
        XtX = P.T @ C @ P
        XtZ = P.T @ C
        Y = np.linalg.pinv(XtX) @ XtZ
        loss = trace - 2.0 * np.sum(Y * XtZ) + float(np.sum((Y @ Y.T) * XtX))
        losses.append(max(loss, 0.0))
        if len(losses) > 1 and losses[-2] - losses[-1] <= tol * max(losses[-2], 1e-300):
            break
    return Y, losses


def _dot(z, weights):
    terms = [e * F.lit(float(w)) for e, w in zip(z, weights) if w != 0.0]
    return sum(terms[1:], terms[0]) if terms else F.lit(0.0)


def basket_low_rank(spark: SparkSession, base_dir: str, rank: int = RANK, seed: int = SEED) -> DataFrame:
    """Rank-8 product archetypes of the standardized basket matrix (quadratic loss, no regularization).

    Writes each basket's scores and the loss after every iteration under
    the checkpoint folder.
    """
    names = [name for _, name in products_in_order(spark, base_dir)]
    matrix = basket_matrix(spark, base_dir)
    z, _, _, _ = standardized_columns(matrix, names)
    C = cross_product(matrix, z)
    Y, losses = als_on_gram(C, rank, seed)
    P = Y.T @ np.linalg.pinv(Y @ Y.T)
    out = scratch_folder(spark, "basket_low_rank")
    scores = matrix.select("basket_id", *[_dot(z, P[:, a]).alias(f"score_{a + 1}") for a in range(rank)])
    scores.write.mode("overwrite").parquet(os.path.join(out, "basket_scores"))
    spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "iteration int, loss double") \
        .write.mode("overwrite").parquet(os.path.join(out, "loss_history"))
    rows = [(a + 1, names[j], float(Y[a, j])) for a in range(rank) for j in range(len(names))]
    return spark.createDataFrame(rows, "archetype int, product string, loading double")


def best_rank_loss(C: np.ndarray, rank: int) -> float:
    """Least possible loss of a rank-``rank`` fit: the eigenvalues of Z'Z beyond the first ``rank``."""
    values = np.sort(np.linalg.eigvalsh(C))[::-1]
    return float(np.clip(values[rank:], 0.0, None).sum())


def basket_reconstruction_anomaly(spark: SparkSession, base_dir: str, rank: int = RANK) -> DataFrame:
    """Per basket: mean squared error of its projection on the 8 leading principal components; ranked."""
    names = [name for _, name in products_in_order(spark, base_dir)]
    matrix = basket_matrix(spark, base_dir)
    z, _, sds, n = standardized_columns(matrix, names)
    keep = [i for i, s in enumerate(sds) if s > 0]
    zk = [z[i] for i in keep]
    C = cross_product(matrix, zk)
    values, vectors = np.linalg.eigh(C / max(n - 1, 1))
    top = vectors[:, np.argsort(values)[::-1][:rank]]
    sq = sum((e * e for e in zk[1:]), zk[0] * zk[0])
    proj = [_dot(zk, top[:, a]) for a in range(top.shape[1])]
    explained = sum((s * s for s in proj[1:]), proj[0] * proj[0])
    errors = matrix.select("basket_id", (F.greatest(sq - explained, F.lit(0.0)) / F.lit(float(len(keep))))
                           .alias("error"))
    return rank_by_value(errors, "error", "basket_id").select("basket_id", "error", "rank")

"""Maximum-likelihood Yeo-Johnson and Box-Cox powers, searched on refining grids.

The normal profile log-likelihood of a power lambda is

    -n/2 log(var_lambda) + (lambda - 1) * J

where ``var_lambda`` is the population variance of the transformed values and
``J`` the sum of log Jacobian terms (independent of lambda). Rows are packed
once; each refinement evaluates a grid of lambdas for all columns in one pass
of matrix operations, and the next grid zooms in around each column's best
point. Three passes of 41 points over [-5, 5] give a resolution of about
0.0006. Values are transformed relative to a typical value of their column, so
the sums of their squares lose no digits.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.passes import add_up, packed
from tablelearn.operators.profile import to_long

LOW, HIGH = -5.0, 5.0
POINTS = 41
PASSES = 3
CHUNK_ROWS = 4096


def _powers(logs: np.ndarray, power: np.ndarray, typical: float) -> np.ndarray:
    """(e^(power log) - e^(power typical)) / power for every value and power; its limit where a power is 0."""
    flat = np.abs(power) < 1e-12
    safe = np.where(flat, 1.0, power)
    out = np.exp(np.outer(logs - typical, safe))
    out -= 1.0
    out *= np.exp(safe * typical) / safe
    out[:, flat] = (logs - typical)[:, None]
    return out


def yeo_johnson(x: np.ndarray, lam: np.ndarray, typical: float) -> np.ndarray:
    """Yeo-Johnson transforms (values x lambdas) up to a constant shift.

    ``typical`` is a typical signed log(1 + |x|) of values with one sign, and 0 where both signs occur.
    """
    out, negative = np.empty((len(x), len(lam))), x < 0
    out[~negative] = _powers(np.log1p(x[~negative]), lam, typical)
    out[negative] = -_powers(np.log1p(-x[negative]), 2.0 - lam, -typical)
    return out


def box_cox(x: np.ndarray, lam: np.ndarray, typical: float) -> np.ndarray:
    """Box-Cox transforms (values x lambdas) up to a constant shift; ``typical`` is a typical log(x)."""
    return _powers(np.log(x), lam, typical)


def power_lambdas(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows (column_name, yeo_johnson_lambda, box_cox_lambda); null for constant columns and for
    Box-Cox where a value is not positive."""
    long = to_long(df, columns).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    info = {r.column_name: r for r in long.groupBy("column_name").agg(
        F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.sum(F.signum("value") * F.log1p(F.abs("value"))).alias("yj"),
        F.sum(F.when(F.col("value") > 0, F.log("value"))).alias("bc")).collect()}
    # Per searched column and family: the transform, the sum of log Jacobian terms and a typical log.
    searched = {}
    for i, c in enumerate(columns):
        if c in info and info[c].lo != info[c].hi:
            r = info[c]
            searched[i, "yj"] = yeo_johnson, r.yj, 0.0 if r.lo < 0 <= r.hi else r.yj / r.n
            if r.lo > 0:
                searched[i, "bc"] = box_cox, r.bc, r.bc / r.n
    best = {key: (LOW + HIGH) / 2 for key in searched}
    step = (HIGH - LOW) / (POINTS - 1)
    offsets = np.arange(POINTS) - (POINTS - 1) // 2
    blocks = packed(df.select(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in columns])
                              .alias("x")), len(columns))
    try:
        for _ in range(PASSES if searched else 0):
            grids = {key: centre + offsets * step for key, centre in best.items()}

            def sums(block):
                total = np.zeros((len(grids), 2, POINTS))
                for at in range(0, len(block["x"]), CHUNK_ROWS):
                    rows = block["x"][at:at + CHUNK_ROWS]
                    for own, ((i, family), lam) in zip(total, grids.items()):
                        transform, _, typical = searched[i, family]
                        t = transform(rows[~np.isnan(rows[:, i]), i], lam, typical)
                        own += t.sum(axis=0), np.einsum("ij,ij->j", t, t)
                return total.ravel()

            found = add_up(blocks, len(grids) * 2 * POINTS, sums).reshape(-1, 2, POINTS)
            for (key, lam), (first, second) in zip(grids.items(), found):
                n = info[columns[key[0]]].n
                var = second / n - (first / n) ** 2
                usable = (var > 0) & (lam >= LOW - 1e-9) & (lam <= HIGH + 1e-9)
                fit = np.where(usable, -n / 2.0 * np.log(np.where(usable, var, 1.0)) + (lam - 1.0) * searched[key][1], -np.inf)
                best[key] = float(lam[np.lexsort((np.abs(lam), -fit))[0]])
            step = step * 2.0 / (POINTS - 1)
    finally:
        blocks.unpersist()
    return df.sparkSession.createDataFrame([(c, best.get((i, "yj")), best.get((i, "bc"))) for i, c in enumerate(columns)],
                                           "column_name string, yeo_johnson_lambda double, box_cox_lambda double")

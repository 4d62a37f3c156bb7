"""Smooth model of time plus a daily cycle, fitted per series, for gap-filling.

The model is a penalised regression spline (P-spline, Eilers and Marx 1996): ``k`` uniform cubic
B-splines over the series' observed span plus ``m`` periodic cubic B-splines over the hour of
day, each with a second-difference penalty; the cyclic part is constrained to sum to zero so
the two bases do not share the constant. Penalties are chosen by generalised cross-validation
(Craven and Wahba 1979).

Distribution: Spark deals the observed values by series, two numbers each, and every series is
fitted where its values are. The normal equations are summed in chunks, so a long series needs
little more memory than its values. Predictions are evaluated back in Spark from the coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metqc.session import cut_lineage

N_CYCLE = 8  # periodic basis functions over the 24-hour day
N_MIN = 10  # a series needs more than this many values to be fitted
DAY = 86400.0
CHUNK = 10_000  # values whose basis functions are held at once
LAMBDAS = [10.0**e for e in np.arange(-3.0, 7.5, 1.0)]
# Each effective degree of freedom counts 1.4 times in GCV, which counters its tendency to
# under-smooth short series (Kim and Gu 2004).
GCV_GAMMA = 1.4


def _bspline_weights(u: Column | np.ndarray) -> list:
    """The four uniform cubic B-spline weights on a segment at local coordinate ``u`` in [0, 1)."""
    om = 1.0 - u
    return [
        om * om * om / 6.0,
        (3.0 * u * u * u - 6.0 * u * u + 4.0) / 6.0,
        (-3.0 * u * u * u + 3.0 * u * u + 3.0 * u + 1.0) / 6.0,
        u * u * u / 6.0,
    ]


def _with_places(df: DataFrame, ts: Column) -> DataFrame:
    """Add where ``ts`` lies in its series' bases: segments ``_seg, _hseg`` and positions ``_u, _uh`` in them.

    Each step is a column of its own, so that it is worked out once a row and not once a use.
    """
    secs = F.unix_seconds(ts)
    rel = (secs - F.col("_t0")).cast("double") / F.greatest(F.col("_t1") - F.col("_t0"), F.lit(1)).cast("double")
    x = F.least(F.greatest(rel, F.lit(0.0)), F.lit(1.0)) * (F.col("_k") - 3).cast("double")
    df = df.withColumns({"_u": x, "_uh": F.pmod(secs, F.lit(86400)).cast("double") / DAY * N_CYCLE})
    df = df.withColumns({"_seg": F.least(F.floor("_u"), F.col("_k") - 4).cast("int"), "_hseg": F.floor("_uh").cast("int")})
    return df.withColumns({"_u": F.col("_u") - F.col("_seg"), "_uh": F.col("_uh") - F.col("_hseg")})


def _weights() -> list[Column]:
    """The 8 local basis weights at the places of ``_with_places``."""
    return _bspline_weights(F.col("_u")) + _bspline_weights(F.col("_uh"))


def _penalty(size: int, cyclic: bool) -> np.ndarray:
    d = np.zeros((size, size))
    for i in range(size):
        if not cyclic and (i == 0 or i == size - 1):
            continue
        for off, c in ((-1, 1.0), (0, -2.0), (1, 1.0)):
            d[i, (i + off) % size] += c
    d = d[~np.all(d == 0, axis=1)]
    return d.T @ d


def _basis(secs: np.ndarray, first: int, last: int, k: int) -> np.ndarray:
    """The values of all ``k`` time and ``N_CYCLE`` cyclic basis functions at ``secs``, one row each."""
    x = (secs - first) / max(last - first, 1) * (k - 3)
    hour = secs % int(DAY) / DAY * N_CYCLE
    seg, hseg = np.minimum(np.floor(x), k - 4).astype(int), np.floor(hour).astype(int)
    steps = np.arange(4)
    rows = np.arange(len(secs))[:, None]
    basis = np.zeros((len(secs), k + N_CYCLE))
    basis[rows, seg[:, None] + steps] = np.column_stack(_bspline_weights(x - seg))
    basis[rows, k + (hseg[:, None] + steps) % N_CYCLE] = np.column_stack(_bspline_weights(hour - hseg))
    return basis


def _solve(xtx: np.ndarray, xty: np.ndarray, yy: float, n: int, k: int) -> list[float] | None:
    """Coefficients with the penalties that GCV prefers, or None if no system can be solved."""
    p = k + N_CYCLE
    pt = np.zeros((p, p))
    pt[:k, :k] = _penalty(k, cyclic=False)
    pc = np.zeros((p, p))
    pc[k:, k:] = _penalty(N_CYCLE, cyclic=True)
    scale = max(np.trace(xtx) / p, 1e-12)
    sum_zero = np.zeros((p, p))
    sum_zero[k:, k:] = 1.0
    base = xtx + scale * 1e3 * sum_zero + scale * 1e-9 * np.eye(p)
    penalties = np.array([lt * pt + lc * pc for lt in LAMBDAS for lc in LAMBDAS])
    # One factorisation of each system gives its coefficients and its effective degrees of freedom.
    solved = np.linalg.solve(base + scale * penalties, np.column_stack([xty, xtx]))
    beta = solved[:, :, 0]
    edf = np.trace(solved[:, :, 1:], axis1=1, axis2=2)
    rss = np.maximum(yy - 2.0 * beta @ xty + ((beta @ xtx) * beta).sum(axis=1), 0.0)
    denom = n - GCV_GAMMA * edf
    gcv = np.where(denom > 0.5, n * rss / (denom * denom), np.inf)
    best = int(np.nanargmin(gcv)) if np.isfinite(gcv).any() else None
    if best is None or not np.all(np.isfinite(beta[best])):
        return None
    return [float(x) for x in beta[best]]


def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit one series, given as ``_secs, value, _kmax``; no row if it has too few values."""
    secs, y, kmax = pdf["_secs"].to_numpy(), pdf["value"].to_numpy(dtype=float), pdf["_kmax"].iloc[0]
    n, first, last = len(pdf), int(secs.min()), int(secs.max())
    k = max(4, n // 4 if pd.isna(kmax) else min(int(kmax), n // 4))
    out = pdf.iloc[: int(n > N_MIN)].drop(columns=["_secs", "value", "_kmax"])
    if out.empty:
        return out.assign(_t0=first, _t1=last, _k=k, coefs=None)
    xtx, xty = np.zeros((k + N_CYCLE, k + N_CYCLE)), np.zeros(k + N_CYCLE)
    for i in range(0, n, CHUNK):
        basis = _basis(secs[i : i + CHUNK], first, last, k)
        xtx += basis.T @ basis
        xty += basis.T @ y[i : i + CHUNK]
    return out.assign(_t0=first, _t1=last, _k=k, coefs=[_solve(xtx, xty, float(y @ y), n, k)])


def fit(obs: DataFrame, keys: Sequence[str], k: Column | int = 20) -> DataFrame:
    """Coefficients per series: ``keys, _t0, _t1, _k, coefs`` for series with more than 10 values.

    ``obs`` holds ``keys, ts, value`` with non-null values only; ``k`` may be a column (per-series
    basis size, e.g. from a fill plan) or a constant. ``_t0`` and ``_t1`` are the first and last
    observed second since the epoch, and ``_k`` is the basis size actually used.
    """
    values = obs.select(*keys, F.unix_seconds("ts").alias("_secs"), "value", (k if isinstance(k, Column) else F.lit(k)).alias("_kmax"))
    schema = T.StructType([*values.select(*keys).schema, *T.StructType.fromDDL("_t0 long, _t1 long, _k int, coefs array<double>")])
    return values.groupBy(*keys).applyInPandas(fit_series, schema).filter(F.col("coefs").isNotNull())


def holdout_scores(observed: DataFrame, keys: Sequence[str], k: int = 20, every: int = 10) -> DataFrame:
    """Hide every ``every``-th value of each series in time order and predict it from the others.

    Returns ``keys, n_fitted, n_hidden, rmse, rmse_mean, skill``; ``rmse_mean`` is the error of
    the fitted values' mean, and ``skill`` the share of its square that the model removes. Series
    with 10 fitted values or fewer, or without a hidden one, have no row.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("ts"))
    marked = cut_lineage(observed.select(*keys, "ts", "value", (place % every == 0).alias("hidden")))
    fitted = marked.filter(~F.col("hidden"))
    means = fitted.groupBy(*keys).agg(F.count("*").alias("n_fitted"), F.avg("value").alias("_mean")).filter(F.col("n_fitted") > N_MIN)
    tried = marked.filter("hidden").join(means, list(keys)).join(cut_lineage(fit(fitted, keys, k)), list(keys), "left")
    tried = with_prediction(tried, "_curve").select(*keys, "n_fitted", "value", "_mean", F.coalesce("_curve", "_mean").alias("_curve"))
    scores = tried.groupBy(*keys, "n_fitted").agg(
        F.count("*").alias("n_hidden"),
        F.sqrt(F.avg(F.pow(F.col("_curve") - F.col("value"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("_mean") - F.col("value"), 2))).alias("rmse_mean"),
    )
    return scores.withColumn("skill", F.when(F.col("rmse_mean") >= 1e-9, 1 - F.pow(F.col("rmse") / F.col("rmse_mean"), 2)))


def with_prediction(df: DataFrame, name: str, wanted: Column | None = None) -> DataFrame:
    """Add the model value at ``ts`` as ``name``, from the columns of ``fit`` (time clamped to the fitted span).

    It is null where the fit is null or ``wanted`` is not true.
    """
    places = _with_places(df, F.col("ts") if wanted is None else F.when(wanted, F.col("ts")))
    w = _weights()
    total = F.lit(0.0)
    for i in range(4):
        total = total + w[i] * F.element_at("coefs", F.col("_seg") + i + 1)
    for i in range(4):
        total = total + w[4 + i] * F.element_at("coefs", F.col("_k") + F.pmod(F.col("_hseg") + i, F.lit(N_CYCLE)) + 1)
    return places.withColumn(name, total).drop("_seg", "_hseg", "_u", "_uh")

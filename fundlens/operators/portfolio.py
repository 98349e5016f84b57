"""Watchlist portfolio analytics: covariance, performance, optimal weights.

Return statistics are Spark aggregates.  The optimisations work on the
watchlist's mean vector and covariance matrix, whose size is fixed by the
watchlist length, and run as Arrow-batched pandas groups: one group for
the maximum-Sharpe portfolio and one group per efficient-frontier point.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRADING_DAYS = 252
RISK_FREE = 0.065


def watchlist(report: DataFrame, bars: DataFrame, size: int = 50) -> DataFrame:
    """Top ``size`` symbols of the latest month by consensus weight that have
    price bars; ``weight`` rescales their weights to sum to one."""
    latest = report.agg(F.max("period").alias("period"))
    priced = bars.select("symbol").distinct()
    cands = (
        report.join(F.broadcast(latest), "period")
        .where(F.col("normalised_holdings") > 0)
        .join(priced, "symbol", "left_semi")
    )
    order = Window.partitionBy("period").orderBy(F.desc("normalised_holdings"), "symbol")
    top = cands.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    total = top.agg(F.sum("normalised_holdings").alias("t"))
    return top.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int").alias("rank"), "symbol", "normalised_holdings",
        (F.col("normalised_holdings") / F.col("t")).alias("weight"),
    )


def watch_returns(returns: DataFrame, watch: DataFrame) -> DataFrame:
    """Log returns of watchlist symbols (the watchlist is a bounded list)."""
    return returns.join(F.broadcast(watch.select("symbol", "weight")), "symbol")


def return_covariance(returns: DataFrame, watch: DataFrame) -> DataFrame:
    """Annualised sample covariance for each pair ``a <= b`` over the days
    both have a return."""
    r = watch_returns(returns, watch).where(F.col("log_return").isNotNull())
    a = r.select(F.col("symbol").alias("symbol_a"), "trade_date", F.col("log_return").alias("ra"))
    b = r.select(F.col("symbol").alias("symbol_b"), "trade_date", F.col("log_return").alias("rb"))
    pairs = a.join(b, "trade_date").where(F.col("symbol_a") <= F.col("symbol_b"))
    n = F.count(F.lit(1))
    cov = pairs.groupBy("symbol_a", "symbol_b").agg(
        n.alias("n_days"),
        F.when(n >= 2, TRADING_DAYS * F.covar_samp("ra", "rb")).alias("covariance"),
    )
    syms = watch.select("symbol")
    all_pairs = syms.select(F.col("symbol").alias("symbol_a")).crossJoin(
        syms.select(F.col("symbol").alias("symbol_b"))
    ).where(F.col("symbol_a") <= F.col("symbol_b"))
    return all_pairs.join(cov, ["symbol_a", "symbol_b"], "left").select(
        "symbol_a", "symbol_b",
        F.coalesce("n_days", F.lit(0)).alias("n_days"), "covariance",
    )


def common_day_returns(returns: DataFrame, watch: DataFrame) -> DataFrame:
    """Returns on the days every watchlist symbol has a non-null return."""
    r = watch_returns(returns, watch).where(F.col("log_return").isNotNull())
    n_syms = watch.agg(F.count(F.lit(1)).alias("n_syms"))
    full_days = (
        r.groupBy("trade_date").agg(F.count(F.lit(1)).alias("k"))
        .crossJoin(F.broadcast(n_syms))
        .where(F.col("k") == F.col("n_syms"))
        .select("trade_date")
    )
    return r.join(full_days, "trade_date", "left_semi")


def portfolio_performance(returns: DataFrame, watch: DataFrame,
                          risk_free: float = RISK_FREE) -> DataFrame:
    """Annual return, volatility and Sharpe ratio at the watchlist weights."""
    r = common_day_returns(returns, watch)
    daily = r.groupBy("trade_date").agg(F.sum(F.col("weight") * F.col("log_return")).alias("r"))
    stats = daily.agg(
        F.count(F.lit(1)).alias("n_days"),
        (TRADING_DAYS * F.avg("r")).alias("annual_return"),
        (F.sqrt(F.lit(float(TRADING_DAYS))) * F.stddev_samp("r")).alias("annual_volatility"),
    )
    sharpe = F.when(
        (F.col("n_days") >= 2) & (F.col("annual_volatility") != 0),
        (F.col("annual_return") - risk_free) / F.col("annual_volatility"),
    )
    return stats.select(
        "n_days", "annual_return",
        F.when(F.col("n_days") >= 2, F.col("annual_volatility")).alias("annual_volatility"),
        sharpe.alias("sharpe"),
    )


def moments(returns: DataFrame, watch: DataFrame) -> DataFrame:
    """One row per watchlist symbol: index ``i``, annualised mean ``mu`` and
    its row of the annualised covariance matrix, in symbol order."""
    r = common_day_returns(returns, watch).select("symbol", "trade_date", "log_return")
    idx = watch.select("symbol", (F.row_number().over(Window.orderBy("symbol")) - 1).alias("i"))
    r = r.join(F.broadcast(idx), "symbol")
    mu = r.groupBy("symbol", "i").agg((TRADING_DAYS * F.avg("log_return")).alias("mu"))
    a = r.select(F.col("i"), "trade_date", F.col("log_return").alias("ra"))
    b = r.select(F.col("i").alias("j"), "trade_date", F.col("log_return").alias("rb"))
    cov = a.join(b, "trade_date").groupBy("i", "j").agg(
        (TRADING_DAYS * F.covar_samp("ra", "rb")).alias("c")
    )
    rows = cov.groupBy("i").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("j", "c"))), lambda x: x["c"]).alias("cov_row")
    )
    return mu.join(rows, "i")


# ------------------------------------------------------------ QP solver ---

def _qp_nonneg(q: np.ndarray, e: np.ndarray, d: np.ndarray, x0: np.ndarray,
               tol: float = 1e-12) -> np.ndarray:
    """Minimise ½ x'Qx subject to E x = d and x >= 0 (primal active set).

    ``x0`` must be feasible.  Each step solves the equality-constrained
    problem on the free variables; a blocking bound joins the working set,
    and a bound with a negative multiplier leaves it.
    """
    n = len(x0)
    x = x0.astype(float).copy()
    work = x <= tol
    m = e.shape[0]
    for _ in range(50 * n + 100):
        free = ~work
        nf = int(free.sum())
        g = q @ x
        kkt = np.zeros((nf + m, nf + m))
        kkt[:nf, :nf] = q[np.ix_(free, free)]
        kkt[:nf, nf:] = e[:, free].T
        kkt[nf:, :nf] = e[:, free]
        rhs = np.concatenate([-g[free], np.zeros(m)])
        sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
        p = np.zeros(n)
        p[free] = sol[:nf]
        lam = -sol[nf:]
        if np.max(np.abs(p)) <= 1e-13 * max(1.0, np.max(np.abs(x))):
            nu = g - e.T @ lam
            nu[free] = 0.0
            nu[~work] = 0.0
            if not work.any() or nu[work].min() >= -1e-12:
                return x
            cand = np.where(work)[0]
            work[cand[np.argmin(nu[cand])]] = False
            continue
        neg = free & (p < 0)
        alpha, block = 1.0, -1
        for i in np.where(neg)[0]:
            a = -x[i] / p[i]
            if a < alpha:
                alpha, block = a, i
        x = x + alpha * p
        if block >= 0:
            x[block] = 0.0
            work[block] = True
    return x


def max_sharpe(mu: np.ndarray, cov: np.ndarray, risk_free: float = RISK_FREE) -> np.ndarray:
    """Long-only weights summing to one with the greatest Sharpe ratio."""
    excess = mu - risk_free
    if excess.max() <= 0:
        vols = np.sqrt(np.maximum(np.diag(cov), 1e-300))
        w = np.zeros(len(mu))
        w[int(np.argmax(excess / vols))] = 1.0
        return w
    k = int(np.argmax(excess))
    y0 = np.zeros(len(mu))
    y0[k] = 1.0 / excess[k]
    y = _qp_nonneg(cov, excess[None, :], np.array([1.0]), y0)
    y = np.maximum(y, 0.0)
    return y / y.sum()


def min_variance_at(mu: np.ndarray, cov: np.ndarray, target: float) -> np.ndarray:
    """Long-only weights summing to one with return ``target`` and least
    variance."""
    lo, hi = int(np.argmin(mu)), int(np.argmax(mu))
    w0 = np.zeros(len(mu))
    if mu[hi] == mu[lo]:
        w0[lo] = 1.0
    else:
        t = min(max(target, mu[lo]), mu[hi])
        share = (mu[hi] - t) / (mu[hi] - mu[lo])
        w0[lo] += share
        w0[hi] += 1.0 - share
    e = np.vstack([np.ones(len(mu)), mu])
    return np.maximum(_qp_nonneg(cov, e, np.array([1.0, target]), w0), 0.0)


def _matrix(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    pdf = pdf.sort_values("i")
    return (list(pdf["symbol"]), pdf["mu"].to_numpy(float),
            np.vstack(pdf["cov_row"].to_numpy()).astype(float))


def _sharpe_group(pdf: pd.DataFrame) -> pd.DataFrame:
    symbols, mu, cov = _matrix(pdf)
    w = max_sharpe(mu, cov)
    ret = float(w @ mu)
    vol = float(np.sqrt(max(w @ cov @ w, 0.0)))
    sharpe = (ret - RISK_FREE) / vol if vol > 0 else None
    return pd.DataFrame({
        "symbol": symbols, "weight": w, "expected_return": ret,
        "volatility": vol, "sharpe": sharpe,
    })


def max_sharpe_weights(m: DataFrame) -> DataFrame:
    """One row per watchlist symbol with its maximum-Sharpe weight."""
    return m.withColumn("g", F.lit(0)).groupBy("g").applyInPandas(
        _sharpe_group,
        "symbol string, weight double, expected_return double, volatility double, sharpe double",
    )


def _frontier_group(pdf: pd.DataFrame) -> pd.DataFrame:
    point = int(pdf["point"].iloc[0])
    target = float(pdf["target_return"].iloc[0])
    _, mu, cov = _matrix(pdf)
    w = min_variance_at(mu, cov, target)
    vol = float(np.sqrt(max(w @ cov @ w, 0.0)))
    return pd.DataFrame({"point": [point], "target_return": [target], "min_volatility": [vol]})


def efficient_frontier(m: DataFrame, points: int = 50) -> DataFrame:
    """Lowest volatility at ``points`` evenly spaced target returns between
    the smallest and largest mean return; each point is its own group."""
    bounds = m.agg(F.min("mu").alias("lo"), F.max("mu").alias("hi"))
    grid = bounds.select(
        "lo", "hi",
        F.explode(
            F.when(F.col("hi") > F.col("lo"), F.sequence(F.lit(1), F.lit(points)))
            .otherwise(F.array(F.lit(1)))
        ).alias("point"),
    ).select(
        "point",
        (F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / (points - 1))
        .alias("target_return"),
    )
    return m.crossJoin(F.broadcast(grid)).groupBy("point").applyInPandas(
        _frontier_group, "point int, target_return double, min_volatility double"
    )

"""Look-back windows anchored on each loan and the statistics over them.

A window is a set of Boolean flags on a long (key, period, measures) table,
so all statistics of all measures come out of one ``groupBy().agg()``: a single
shuffle with map-side partial aggregation, however many features are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.expressions import safe_divide


def lookback_flags(lag: str | Column, months: int = 6, split: int = 3) -> dict[str, Column]:
    """Flags by month lag: L6M is lag 1..months, L3M 1..split, F3M split+1..months; lag 0 is in none."""
    x = F.col(lag) if isinstance(lag, str) else lag
    return {
        "in_l6m": F.coalesce(x.between(1, months), F.lit(False)),
        "in_l3m": F.coalesce(x.between(1, split), F.lit(False)),
        "in_f3m": F.coalesce(x.between(split + 1, months), F.lit(False)),
    }


def ordinal_flags(order: str | Column, months: int = 6, split: int = 3) -> dict[str, Column]:
    """Flags by 0-based position: L6M is 0..months-1, F3M 0..split-1, L3M split..months-1."""
    x = F.col(order) if isinstance(order, str) else order
    return {
        "in_l6m": F.coalesce(x.between(0, months - 1), F.lit(False)),
        "in_f3m": F.coalesce(x.between(0, split - 1), F.lit(False)),
        "in_l3m": F.coalesce(x.between(split, months - 1), F.lit(False)),
    }


def _is_exact(df: DataFrame, name: str, scales: dict[str, int]) -> bool:
    return name in scales or isinstance(df.schema[name].dataType, T.DecimalType)


def _as_double(x: Column, scale: int | None) -> Column:
    return x.cast("double") if scale is None else x.cast("double") / F.lit(float(scale))


def _mean(measure: Column, flag: Column, exact: bool, scale: int | None) -> Column:
    """Mean of the non-null values inside the window; exact input is summed exactly first."""
    inside = F.when(flag, measure)
    if exact:
        return F.try_divide(_as_double(F.sum(inside), scale), F.count(inside).cast("double"))
    return F.avg(inside)


def window_stats(df: DataFrame, by: list[str], measures: list[str], stats: dict[str, list[str]], *,
                 l6m: str = "in_l6m", l3m: str = "in_l3m", f3m: str = "in_f3m",
                 on_zero: str = "null", scales: dict[str, int] | None = None,
                 more: list[Column] | None = None) -> DataFrame:
    """Per ``by`` key, the requested statistics of each measure over the flagged windows.

    ``stats`` maps a measure to any of ``avg``, ``f3m``, ``l3m``, ``trend``,
    ``max``, ``min``, ``vol`` and ``sum``, named ``<measure>_<stat>`` (``avg``
    is ``_avg_l6m``, ``trend`` ``_trend_l6m``, ``vol`` ``_vol_l6m`` and ``sum``
    ``_sum_l6m``). Gaps are not zero-filled. ``l3m`` is null when the key has
    no F3M row, so the trend only exists with both halves. ``vol`` is
    ``(max - min) / max``. Zero denominators follow :func:`safe_divide`.
    Decimal measures and integer measures listed in ``scales`` (value times
    the scale, see :func:`creditlens.functions.expressions.scaled_sgd`) are
    summed exactly and turned into doubles only at the end. ``more`` are further
    named aggregates that the same pass computes; they keep their names.
    """
    scales = scales or {}
    more = more or []
    aggs: list[Column] = [
        F.count(F.when(F.col(l6m), F.lit(1))).alias("_rows_l6m"),
        F.count(F.when(F.col(f3m), F.lit(1))).alias("_rows_f3m"),
    ]
    post: list[Column] = []
    for m in measures:
        want = set(stats.get(m, []))
        dec = _is_exact(df, m, scales)
        sc = scales.get(m)
        x = F.col(m)
        if "avg" in want:
            aggs.append(_mean(x, F.col(l6m), dec, sc).alias(f"{m}_avg_l6m"))
        if want & {"f3m", "l3m", "trend"}:
            aggs.append(_mean(x, F.col(f3m), dec, sc).alias(f"_{m}_f3m"))
            aggs.append(_mean(x, F.col(l3m), dec, sc).alias(f"_{m}_l3m"))
        if want & {"max", "min", "vol"}:
            aggs.append(F.max(F.when(F.col(l6m), x)).alias(f"_{m}_max"))
            aggs.append(F.min(F.when(F.col(l6m), x)).alias(f"_{m}_min"))
        if "sum" in want:
            aggs.append(F.sum(F.when(F.col(l6m), x)).alias(f"_{m}_sum"))
    grouped = df.groupBy(*by).agg(*aggs, *more)
    further = grouped.columns[len(by) + len(aggs):]

    for m in measures:
        want = set(stats.get(m, []))
        sc = scales.get(m)
        if "avg" in want:
            post.append(F.col(f"{m}_avg_l6m"))
        if want & {"f3m", "l3m", "trend"}:
            f = F.col(f"_{m}_f3m")
            lr = F.when(F.col("_rows_f3m") > 0, F.col(f"_{m}_l3m"))
            if "f3m" in want:
                post.append(f.alias(f"{m}_f3m"))
            if "l3m" in want:
                post.append(lr.alias(f"{m}_l3m"))
            if "trend" in want:
                post.append((safe_divide(lr, f, on_zero) - F.lit(1.0)).alias(f"{m}_trend_l6m"))
        if want & {"max", "min", "vol"}:
            mx, mn = F.col(f"_{m}_max"), F.col(f"_{m}_min")
            if "max" in want:
                post.append(_as_double(mx, sc).alias(f"{m}_max"))
            if "min" in want:
                post.append(_as_double(mn, sc).alias(f"{m}_min"))
            if "vol" in want:
                post.append(safe_divide(_as_double(mx - mn, sc), _as_double(mx, sc), on_zero).alias(f"{m}_vol_l6m"))
        if "sum" in want:
            total = F.when(F.col("_rows_l6m") > 0, F.coalesce(F.col(f"_{m}_sum"), F.lit(0)))
            post.append(_as_double(total, sc).alias(f"{m}_sum_l6m"))
    return grouped.select(*[F.col(k) for k in by], *post, F.col("_rows_l6m").alias("rows_l6m"), *further)

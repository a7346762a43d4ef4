"""Accuracy metrics as one grouped aggregate.

A is the actual value, F the prediction. Rows where either is NULL are left
out of every sum and count. ``regression_metrics`` returns MSE, RMSE, R^2,
MAE, explained variance and sMAPE (0-200 scale) in a single pass; nothing is
collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.functions.columns import col_of, inverse_log


def symmetric_pct_error(actual: str | Column, predicted: str | Column) -> Column:
    """200 * |F - A| / (|A| + |F|), 0 when A = F = 0; within 0-200.

    With A and F of opposite signs the ratio is exactly 1, which rounding can
    push a few units in the last place above; the result is capped at 200.
    """
    a, f = col_of(actual), col_of(predicted)
    denom = F.abs(a) + F.abs(f)
    return F.when(denom == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(200.0), 200.0 * F.abs(f - a) / denom))


def with_errors(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Per-row squared error and symmetric percentage error."""
    a, f = F.col(actual), F.col(predicted)
    return (df.withColumn("squared_error", F.pow(f - a, 2))
            .withColumn("sym_pct_error", symmetric_pct_error(a, f)))


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: list[str] | None = None,
                       price_bases: dict[str, float] | None = None) -> DataFrame:
    """n, mse, rmse, r2, mae, explained_variance, smape per group.

    ``price_bases`` maps extra output names to log bases: each adds the sMAPE
    of ``base ** A`` against ``base ** F`` (the price-scale error of a
    log-scale model).
    """
    by = by or []
    a, f = F.col(actual).cast("double"), F.col(predicted).cast("double")
    both = df.filter(a.isNotNull() & f.isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(f - a, 2)).alias("mse"),
        F.sum(F.pow(f - a, 2)).alias("_sse"),
        F.var_pop(a).alias("_var_a"),
        F.avg(F.abs(f - a)).alias("mae"),
        F.var_pop(f).alias("_var_f"),
        F.avg(f).alias("_mean_f"),
        F.avg(a).alias("_mean_a"),
        F.avg(symmetric_pct_error(a, f)).alias("smape"),
    ]
    for name, base in (price_bases or {}).items():
        aggs.append(F.avg(symmetric_pct_error(inverse_log(a, base), inverse_log(f, base))).alias(name))
    out = both.groupBy(*by).agg(*aggs)
    sst = F.col("_var_a") * F.col("n")
    return out.select(
        *by, "n", "mse", F.sqrt("mse").alias("rmse"),
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
        "mae",
        (F.col("_var_f") + F.pow(F.col("_mean_f") - F.col("_mean_a"), 2)).alias("explained_variance"),
        "smape",
        *list(price_bases or {}),
    )


LOG10_PRICE = {"smape_price": 10.0}
LOG10_AND_E_PRICE = {"smape_price": 10.0, "smape_price_e": math.e}


def metrics_sql(source: str, a: str, f: str, by: str = "", price: dict[str, str] | None = None) -> str:
    """Reference SQL (DuckDB dialect) for ``regression_metrics``; ``price``
    maps output names to a SQL function applied to A and F (``'pow(10, {})'``)."""
    def smape(x: str, y: str) -> str:
        return (f"avg(CASE WHEN abs({x}) + abs({y}) = 0 THEN 0 "
                f"ELSE 200 * abs({y} - {x}) / (abs({x}) + abs({y})) END)")
    extra = "".join(
        f",\n       {smape(fn.format(a), fn.format(f))} AS {name}" for name, fn in (price or {}).items())
    group = f"GROUP BY {by}" if by else ""
    sel_by = f"{by}, " if by else ""
    return f"""
SELECT {sel_by}count(*) AS n, avg(({f} - {a}) ^ 2) AS mse, sqrt(avg(({f} - {a}) ^ 2)) AS rmse,
       CASE WHEN var_pop({a}) > 0 THEN 1 - sum(({f} - {a}) ^ 2) / (var_pop({a}) * count(*)) END AS r2,
       avg(abs({f} - {a})) AS mae,
       var_pop({f}) + (avg({f}) - avg({a})) ^ 2 AS explained_variance,
       {smape(a, f)} AS smape{extra}
FROM {source} WHERE {a} IS NOT NULL AND {f} IS NOT NULL
{group}"""

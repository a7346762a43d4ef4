"""Same-day regressions of close on volume and four-row changes.

Models are Spark ML pipelines (``VectorAssembler`` followed by a
gradient-boosted tree or a ridge-penalised gaussian GLM), fitted as
distributed jobs over all rows they are given. The ridge model also has a
closed form that needs only one grouped aggregate, which fits it for every
instrument at once (``ridge_by_group``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.operators.boosting import grid_predictions, held_out_errors
from pricelab.session import checkpoint_dir

RIDGE_PENALTY = 0.3
GLM_MAX_ITER = 10
MODEL_SEED = 42
# Gradient-boosted tree settings used unless a caller overrides them.
GBT_DEFAULTS = {"maxIter": 20, "maxDepth": 5, "maxBins": 32, "stepSize": 0.1,
                "subsamplingRate": 1.0, "lossType": "squared", "seed": MODEL_SEED}
# Tuning grid: tree depth, split bins and boosting rounds (variance impurity).
GBT_GRID = {"maxDepth": [5, 10, 15], "maxBins": [25, 30, 35], "maxIter": [5, 10, 15, 20, 25]}
CV_FOLDS = 5
QUANTILE_ERROR = 0.001  # in ranks, of the edges of feature bins


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def gbt_estimator(label: str, **params) -> GBTRegressor:
    settings = {**GBT_DEFAULTS, **params}
    return GBTRegressor(labelCol=label, featuresCol="features", predictionCol="prediction",
                        impurity="variance", **settings)


def fit_gbt(train: DataFrame, features: list[str], label: str, **params) -> PipelineModel:
    """Boosted regression trees on ``features`` (in that order).

    Boosting checkpoints its per-round state every ``checkpointInterval``
    rounds when a checkpoint folder is set, which keeps lineage short; the
    cluster's shared folder is made sure of first.
    """
    checkpoint_dir(train.sparkSession)
    return Pipeline(stages=[assembler(features), gbt_estimator(label, **params)]).fit(train)


def fit_glm(train: DataFrame, features: list[str], label: str, reg: float = RIDGE_PENALTY,
            max_iter: int = GLM_MAX_ITER) -> PipelineModel:
    """Gaussian GLM with identity link and L2 penalty ``reg``."""
    glm = GeneralizedLinearRegression(family="gaussian", link="identity", maxIter=max_iter,
                                      regParam=reg, labelCol=label, featuresCol="features",
                                      predictionCol="prediction")
    return Pipeline(stages=[assembler(features), glm]).fit(train)


def score(model: PipelineModel | BinnedTrees, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted pipeline; keep ``keep`` columns beside ``prediction``."""
    return model.transform(rows).select(*keep, "prediction")


def glm_coefficients(spark: SparkSession, model: PipelineModel, n_train: int,
                     features: list[str]) -> DataFrame:
    """One-row table of a fitted GLM: n_train, intercept and coefficients."""
    glm = model.stages[-1]
    names = ["n_train", "intercept"] + [f"coef_{f}" for f in features]
    schema = T.StructType([T.StructField("n_train", T.LongType())]
                          + [T.StructField(n, T.DoubleType()) for n in names[1:]])
    row = (int(n_train), float(glm.intercept), *[float(c) for c in glm.coefficients])
    return spark.createDataFrame([row], schema)


@dataclass
class TuningResult:
    """Cross-validation outcome: every setting's mean fold MSE and the winner
    refitted on all training rows."""

    settings: list[tuple[int, int, int, float]]  # (max_depth, max_bins, max_iter, mean_mse)
    best: tuple[int, int, int]
    best_model: BinnedTrees


def feature_bins(rows: DataFrame, features: list[str], bins: list[int]) -> dict[int, Bucketizer]:
    """For each number of ``bins``, what puts every feature into so many of like size."""
    shares = sorted({i / n for n in bins for i in range(1, n)})
    values = [dict(zip(shares, found)) for found in rows.approxQuantile(features, shares, QUANTILE_ERROR)]
    return {n: Bucketizer(splitsArray=[sorted({-math.inf, *(v[i / n] for i in range(1, n)), math.inf}) for v in values],
                          inputCols=features, outputCols=_binned(features)) for n in bins}


def _binned(features: list[str]) -> list[str]:
    return [f"{f}_bin" for f in features]


def label_cells(binned: DataFrame, label: str, by: list[str]) -> DataFrame:
    """Number of rows, and mean and variance of their labels, for each cell of binned features."""
    return binned.groupBy(*by).agg(F.count(label).alias("n"), F.avg(label).alias("mean"),
                                   F.var_pop(label).alias("variance"))


def packed_cells(binned: DataFrame, label: str, by: list[str]) -> DataFrame:
    """The cells as one row with an array for each column."""
    columns = [*by, "n", "mean", "variance"]
    return (label_cells(binned, label, by).agg(F.collect_list(F.struct(*columns)).alias("cells"))
            .select(*[F.col(f"cells.{c}").alias(c) for c in columns]))


@dataclass
class BinnedTrees:
    """Boosted trees on few binned features, as a table of what they predict for each cell."""

    bins: Bucketizer
    predictions: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        places = self.bins.getOutputCols()
        return self.bins.transform(rows).join(F.broadcast(self.predictions), places, "left").drop(*places)


def fit_binned_trees(train: DataFrame, bins: Bucketizer, label: str, depth: int, max_bins: int,
                     rounds: int) -> BinnedTrees:
    """Fit boosted trees to all rows of ``train`` by way of their cells."""
    checkpoint_dir(train.sparkSession)
    places, step = bins.getOutputCols(), GBT_DEFAULTS["stepSize"]

    def run(batches):
        for batch in batches:
            for cells in batch.to_dict("records"):
                yield grid_predictions(pd.DataFrame(cells), places, max_bins, depth, rounds, step)

    schema = ", ".join(f"`{p}` double" for p in places) + ", prediction double"
    predictions = packed_cells(bins.transform(train), label, places).mapInPandas(run, schema)
    return BinnedTrees(bins, predictions.checkpoint())


def tune_gbt(train: DataFrame, features: list[str], label: str, fold_col: str,
             grid: dict[str, list[int]] | None = None, folds: int = CV_FOLDS,
             parallelism: int | None = None) -> TuningResult:
    """K-fold search over tree depth, split bins and boosting rounds by MSE.

    Boosting is sequential and, with a fixed seed and no subsampling, the
    first k trees of an n-round model are exactly the k-round model. So each
    (depth, bins, fold) is fitted once with the largest round count, and its
    error on the held-out fold after every round scores every round count of
    the grid. ``fold_col`` holds each row's fold (0..folds-1), derived from its
    key so folds do not depend on partitioning. The winner is refitted on all of
    ``train``.

    Features are binned by their quantiles over ``train`` and all rows are counted
    by cell, in one aggregate for each number of bins. The fits need only the
    cells (see ``boosting``), at most bins ** features of each fold. They are
    spread over ``parallelism`` tasks, by default one for each fit.
    """
    grid = grid or GBT_GRID
    rounds = sorted(grid["maxIter"])
    bins = feature_bins(train, features, grid["maxBins"])
    places = _binned(features)
    packed = [packed_cells(bins[b].transform(train).withColumn("fold", F.col(fold_col)), label, [*places, "fold"])
              .withColumn("bins", F.lit(b)) for b in grid["maxBins"]]
    fits = reduce(DataFrame.unionByName, packed).select(
        "*", F.explode(F.array(*map(F.lit, grid["maxDepth"]))).alias("depth")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("held_out"))
    step = GBT_DEFAULTS["stepSize"]

    def run(batches):
        for batch in batches:
            for fit in batch.to_dict("records"):
                cells = pd.DataFrame({c: fit[c] for c in (*places, "fold", "n", "mean", "variance")})
                errors = held_out_errors(cells, places, fit["held_out"], fit["depth"], rounds[-1], step)
                yield pd.DataFrame({"depth": fit["depth"], "bins": fit["bins"], "held_out": fit["held_out"],
                                    "errors": [errors]})

    tasks = parallelism or len(grid["maxDepth"]) * len(grid["maxBins"]) * folds
    scored = {(r.depth, r.bins, r.held_out): r.errors for r in fits.repartition(tasks).mapInPandas(
        run, "depth int, bins int, held_out int, errors array<double>").collect()}
    settings = []
    for d in grid["maxDepth"]:
        for b in grid["maxBins"]:
            for k in rounds:
                mean_mse = sum(scored[d, b, f][k - 1] for f in range(folds)) / folds
                settings.append((d, b, k, mean_mse))
    best = min(settings, key=lambda s: (s[3], s[0], s[1], s[2]))
    best_model = fit_binned_trees(train, bins[best[1]], label, *best[:3])
    return TuningResult(settings, best[:3], best_model)


def tuning_table(spark: SparkSession, result: TuningResult) -> DataFrame:
    """One row per setting: max_depth, max_bins, max_iter, mean_mse and
    setting_rank (1 = lowest mean_mse; ties by depth, bins, rounds)."""
    order = sorted(result.settings, key=lambda s: (s[3], s[0], s[1], s[2]))
    rows = [(*s, rank) for rank, s in enumerate(order, start=1)]
    schema = "max_depth int, max_bins int, max_iter int, mean_mse double, setting_rank int"
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------ closed-form ridge ----
# With C the population covariance matrix of the three features, r their
# population covariances with the label and sigma the label's population
# standard deviation, beta = (C + (lambda / sigma) diag(C))^-1 r and
# intercept = mean(y) - beta . mean(x). The expressions below are plain SQL,
# shared by the Spark aggregate and the reference statement.

def _ridge_aggregates_sql(x: list[str], y: str) -> list[str]:
    out = [f"count({y}) AS n_train", f"stddev_pop({y}) AS s_y", f"avg({y}) AS m_y"]
    for i in range(3):
        out.append(f"avg({x[i]}) AS m_{i}")
        out.append(f"covar_pop({x[i]}, {y}) AS r_{i}")
        for j in range(i, 3):
            out.append(f"covar_pop({x[i]}, {x[j]}) AS c_{i}{j}")
    return out


def _div(a: str, b: str, dialect: str) -> str:
    if dialect == "spark":
        return f"try_divide({a}, {b})"
    return f"(({a}) / NULLIF({b}, 0))"


def _ridge_solution_sql(lam: float, dialect: str) -> dict[str, str]:
    k = f"{_div(str(lam), 's_y', dialect)}"
    m = {(i, j): (f"(c_{i}{j} * (1 + {k}))" if i == j else f"c_{min(i, j)}{max(i, j)}")
         for i in range(3) for j in range(3)}
    adj = {
        (0, 0): f"({m[1, 1]} * {m[2, 2]} - {m[1, 2]} * {m[1, 2]})",
        (0, 1): f"({m[0, 2]} * {m[1, 2]} - {m[0, 1]} * {m[2, 2]})",
        (0, 2): f"({m[0, 1]} * {m[1, 2]} - {m[0, 2]} * {m[1, 1]})",
        (1, 1): f"({m[0, 0]} * {m[2, 2]} - {m[0, 2]} * {m[0, 2]})",
        (1, 2): f"({m[0, 1]} * {m[0, 2]} - {m[0, 0]} * {m[1, 2]})",
        (2, 2): f"({m[0, 0]} * {m[1, 1]} - {m[0, 1]} * {m[0, 1]})",
    }
    for (i, j) in list(adj):
        adj[j, i] = adj[i, j]
    det = f"({m[0, 0]} * {adj[0, 0]} + {m[0, 1]} * {adj[0, 1]} + {m[0, 2]} * {adj[0, 2]})"
    scale = f"abs({m[0, 0]} * {m[1, 1]} * {m[2, 2]})"
    status = (f"CASE WHEN n_train < 4 THEN 'too_few_rows' "
              f"WHEN NOT (s_y > 0) THEN 'singular' "
              f"WHEN abs({det}) <= 1e-12 * {scale} THEN 'singular' ELSE 'ok' END")
    betas = [_div(f"({adj[i, 0]} * r_0 + {adj[i, 1]} * r_1 + {adj[i, 2]} * r_2)", det, dialect)
             for i in range(3)]
    intercept = f"(m_y - ({betas[0]} * m_0 + {betas[1]} * m_1 + {betas[2]} * m_2))"
    return {"status": status, "intercept": intercept,
            "b_0": betas[0], "b_1": betas[1], "b_2": betas[2]}


def ridge_statement(source: str, x: list[str], y: str, lam: float = RIDGE_PENALTY,
                    by: str = "") -> str:
    """Reference SQL (DuckDB dialect) of the closed-form ridge per group."""
    sol = _ridge_solution_sql(lam, "duckdb")
    group = f"GROUP BY {by}" if by else ""
    sel_by = f"{by}, " if by else ""
    coefs = ",\n       ".join(
        f"CASE WHEN status = 'ok' THEN {sol[f'b_{i}']} END AS coef_{x[i]}" for i in range(3))
    return f"""
SELECT {sel_by}n_train, status,
       CASE WHEN status = 'ok' THEN {sol['intercept']} END AS intercept,
       {coefs}
FROM (SELECT *, {sol['status']} AS status
      FROM (SELECT {sel_by}{', '.join(_ridge_aggregates_sql(x, y))} FROM {source} {group}))"""


def ridge_by_group(rows: DataFrame, features: list[str], label: str, by: list[str],
                   lam: float = RIDGE_PENALTY) -> DataFrame:
    """Closed-form ridge fit per group in one aggregate; rows without a label do not count.

    Columns: *by, n_train, status ('ok', 'too_few_rows' or 'singular'),
    intercept and one coef_<feature> per feature (NULL unless 'ok').
    """
    aggs = [F.expr(e) for e in _ridge_aggregates_sql(features, label)]
    stats = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    sol = _ridge_solution_sql(lam, "spark")
    with_status = stats.withColumn("status", F.expr(sol["status"]))
    ok = F.col("status") == "ok"
    return with_status.select(
        *by, "n_train", "status",
        F.when(ok, F.expr(sol["intercept"])).alias("intercept"),
        *[F.when(ok, F.expr(sol[f"b_{i}"])).alias(f"coef_{features[i]}") for i in range(3)])


# Reference SQL (DuckDB dialect) for the ridge model over the hash split.
def _ridge_sql_set():
    from pricelab.functions.metrics import metrics_sql
    from pricelab.operators.features import FEATURES_CTE, LOG_FEATURES

    ridge = ridge_statement("train", LOG_FEATURES, "close_log")
    per_instrument = ridge_statement("train", LOG_FEATURES, "close_log", by="instrument_id")
    coef_cols = ", ".join(f"coef_{f}" for f in LOG_FEATURES)
    prediction = " + ".join(f"m.coef_{f} * t.{f}" for f in LOG_FEATURES)
    model_cte = f"""{FEATURES_CTE},
train AS (SELECT * FROM split WHERE bucket < 80),
model AS ({ridge}),
scored AS (
  SELECT t.instrument_id, t.trade_date, t.year, t.close_log, m.intercept + {prediction} AS prediction
  FROM split t CROSS JOIN model m WHERE t.bucket >= 80
)"""
    glm_ridge = f"""
WITH {model_cte}
SELECT n_train, intercept, {coef_cols} FROM model
"""
    score_holdout = f"""
WITH {model_cte}
SELECT instrument_id, trade_date, year, close_log, prediction FROM scored
"""
    row_errors = f"""
WITH {model_cte}
SELECT instrument_id, trade_date, close_log AS actual, prediction AS predicted,
       (prediction - close_log) ^ 2 AS squared_error,
       CASE WHEN abs(close_log) + abs(prediction) = 0 THEN 0
            ELSE 200 * abs(prediction - close_log) / (abs(close_log) + abs(prediction)) END AS sym_pct_error
FROM scored
"""
    holdout = f"""
WITH {model_cte}
{metrics_sql('scored', 'close_log', 'prediction', price={'smape_price': 'pow(10, {})', 'smape_price_e': 'exp({})'})}
"""
    per_inst = f"""
WITH {FEATURES_CTE},
train AS (SELECT * FROM split WHERE bucket < 80),
fits AS ({per_instrument}),
ids AS (SELECT DISTINCT instrument_id FROM features)
SELECT i.instrument_id, coalesce(f.n_train, 0) AS n_train, coalesce(f.status, 'too_few_rows') AS status,
       f.intercept, {', '.join('f.coef_' + x for x in LOG_FEATURES)}
FROM ids i LEFT JOIN fits f ON f.instrument_id = i.instrument_id
"""
    return glm_ridge, score_holdout, row_errors, holdout, per_inst


(GLM_RIDGE_SQL, SCORE_HOLDOUT_SQL, ROW_ERRORS_SQL, GLM_HOLDOUT_METRICS_SQL,
 GLM_RIDGE_PER_INSTRUMENT_SQL) = _ridge_sql_set()

"""Jobs over the price model: training, evaluation, scoring and error reports.

All of them start from the processed listing table built from the raw
listings in ``folder``; the model is fitted from one moments pass over it.
"""

from __future__ import annotations

import json
import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.scores import clip_price, hash_unit
from pricelens.functions.vectors import dot_with
from pricelens.operators import regression, reports
from pricelens.plans import pipeline
from pricelens.session import run_dir
from pricelens.sources import model_store, predictions_store
from pricelens.sources.tables import raw_listings

log = logging.getLogger("pricelens")

SWEEP_RATES = (0.001, 0.003, 0.01, 0.03, 0.1)
CV_FOLDS = 5
#: Features with one slot per label; they count as features even without any label.
LABEL_FEATURES = ("brand", "condition")
CV_SEED = "cv"


def _prepared(spark: SparkSession, folder: str) -> pipeline.Preprocessed:
    return pipeline.preprocess(raw_listings(spark, folder))


def _trained(spark: SparkSession, folder: str, **kw):
    pre = _prepared(spark, folder)
    model = pipeline.fit_price_model(pre.processed, pre.features.width, pre.features.slots, **kw)
    return pre, model


def _scored(spark: SparkSession, folder: str, keep=()):
    pre, model = _trained(spark, folder)
    return pre, model, pipeline.score_split(pre.processed, model.weights, "test", keep=keep)


def _weights_frame(spark: SparkSession, weights, extra: dict | None = None) -> DataFrame:
    extra = extra or {}
    fields = [T.StructField("position", T.IntegerType()), T.StructField("weight", T.DoubleType())]
    fields += [T.StructField(k, T.DoubleType()) for k in extra]
    rows = [(i, float(w), *[None if v is None else float(v) for v in extra.values()]) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, T.StructType(fields))


# ------------------------------------------------------------------ training


def fitted_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights after 50 gradient steps at rate 0.01 (intercept at position 0)."""
    _, model = _trained(spark, folder)
    return _weights_frame(spark, model.weights)


def training_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Training RMSE before each of the 50 updates."""
    _, model = _trained(spark, folder)
    rows = [(i + 1, float(r)) for i, r in enumerate(model.history)]
    return spark.createDataFrame(rows, "iteration int, rmse double")


def gradient_terms(spark: SparkSession, folder: str, weights=None) -> DataFrame:
    """Σ e·x, Σ e² and n over train rows for the given weights (default zero)."""
    pre = _prepared(spark, folder)
    w = list(weights) if weights is not None else [0.0] * (pre.features.width + 1)
    train = pre.processed.where(F.col("split") == "train")
    return regression.gradient_sums(train, w)


def ridge_weights(spark: SparkSession, folder: str, penalty: float = regression.RIDGE_PENALTY) -> DataFrame:
    """Gradient descent with an L2 penalty on the non-intercept weights."""
    _, model = _trained(spark, folder, penalty=penalty)
    test_rmse = model.test.rmse(model.weights) if model.test.n else None
    return _weights_frame(spark, model.weights, {"test_rmse": test_rmse})


def rate_sweep(spark: SparkSession, folder: str, rates=SWEEP_RATES) -> DataFrame:
    """Final train and test RMSE at several learning rates (one data pass)."""
    pre = _prepared(spark, folder)
    base = pipeline.fit_price_model(pre.processed, pre.features.width, pre.features.slots)
    rows = []
    for rate in rates:
        w, _ = regression.gradient_descent(base.train, regression.ITERATIONS, rate)
        rows.append((float(rate), base.train.rmse(w), base.test.rmse(w) if base.test.n else None))
    return spark.createDataFrame(rows, "rate double, train_rmse double, test_rmse double")


def least_squares_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The least-squares optimum (minimum norm) and its train and test errors."""
    pre, model = _trained(spark, folder)
    w = regression.least_squares(model.train)
    test = pipeline.score_split(pre.processed, w, "test")
    m = test.agg(*regression.metric_aggs())
    return m.select(
        F.lit(model.train.rmse(w)).cast("double").alias("train_rmse"),
        F.col("rmse").alias("test_rmse"),
        F.col("mae").alias("test_mae"),
        F.col("r2").alias("test_r2"),
    )


def cross_validation(spark: SparkSession, folder: str, folds: int = CV_FOLDS) -> DataFrame:
    """K-fold cross-validation of the gradient-descent model on train rows.

    One moments pass grouped by fold gives every fold's fitting moments (the
    total minus the fold); one scoring pass with a per-fold weight literal
    gives every fold's validation errors.
    """
    pre = _prepared(spark, folder)
    width = pre.features.width
    train = pre.processed.where(F.col("split") == "train")
    fold = F.floor(F.lit(folds) * hash_unit("item_id", CV_SEED)).cast("int")
    train = train.withColumn("fold", fold)
    mom = regression.moments(train, width, group="fold")
    total = regression.Moments.zero(width)
    for m in mom.values():
        total = total + m
    weights, n_fit = [], []
    for f in range(folds):
        fit = total - mom.get(f, regression.Moments.zero(width))
        n_fit.append(fit.n)
        weights.append(regression.gradient_descent(fit)[0] if fit.n else np.zeros(width + 1))
    w_lit = F.array(*[F.array(*[F.lit(float(x)) for x in w]) for w in weights])
    w_row = F.element_at(w_lit, F.col("fold") + 1)
    pred = F.aggregate(
        F.zip_with(F.col("features"), F.slice(w_row, 2, width), lambda a, b: a * b), w_row[0], lambda acc, x: acc + x
    )
    scored = train.select("fold", F.col("price").alias("actual_price"), pred.alias("predicted_price"))
    per_fold = scored.groupBy("fold").agg(*regression.metric_aggs())
    frame = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    n_fit_of = F.element_at(F.array(*[F.lit(n).cast("bigint") for n in n_fit]), F.col("fold") + 1)
    return frame.join(per_fold, "fold", "left").select(
        "fold",
        n_fit_of.alias("n_fit"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_valid"),
        "rmse",
        "mae",
        "r2",
    )


# ------------------------------------------------------------------- scoring


def all_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Unclamped predicted price of every processed listing (both splits)."""
    pre, model = _trained(spark, folder)
    return pre.processed.select("item_id", "split", dot_with("features", model.weights).alias("predicted_price"))


def explained_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """How many dollars each feature adds to a test listing's predicted price, or takes from it."""
    pre, model = _trained(spark, folder)
    test = pre.processed.where(F.col("split") == "test")
    return regression.contributions(test, model.weights, pre.features.slots, LABEL_FEATURES)


def clipped_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions clamped to 50..5000 for display."""
    return all_predictions(spark, folder).select("item_id", clip_price("predicted_price").alias("clipped_price"))


def test_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Squared, absolute and percent error of every test prediction."""
    _, _, scored = _scored(spark, folder)
    d = F.col("predicted_price") - F.col("actual_price")
    return scored.select("item_id", (d * d).alias("squared_error"), "error", "error_percent")


def test_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE, R² and count on the test split."""
    _, _, scored = _scored(spark, folder)
    return regression.regression_metrics(scored)


def train_and_evaluate(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit on train, report test metrics, and save the model (overwriting)."""
    pre, model, scored = _scored(spark, folder)
    path = model_path or run_dir(spark, "model")
    model_store.save_model(spark, model.weights, pre.features.slots, path)
    log.info("model saved to %s", path)
    m = regression.regression_metrics(scored)
    return m.select(
        "rmse",
        "mae",
        "r2",
        F.col("n").alias("n_test"),
        F.lit(model.train.n).cast("bigint").alias("n_train"),
        F.lit(regression.ITERATIONS).cast("int").alias("iterations"),
        F.lit(regression.LEARNING_RATE).cast("double").alias("learning_rate"),
    )


def score_and_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the model, reload it, score the test split, save the prediction
    records and the reports (summary, error buckets, best and worst), and
    return the prediction records as stored."""
    pre, model = _trained(spark, folder)
    out = out or run_dir(spark, "scoring")
    model_store.save_model(spark, model.weights, pre.features.slots, f"{out}/model")
    weights = model_store.load_weights(spark, f"{out}/model")
    scored = pipeline.score_split(pre.processed, weights, "test")
    predictions_store.save_predictions(scored, f"{out}/predictions")
    stored = predictions_store.load_predictions(spark, f"{out}/predictions")
    write_reports(stored, f"{out}/reports")
    return stored


def write_reports(scored: DataFrame, path: str) -> dict:
    """Write and log the scoring reports; returns them as small dicts."""
    out = {}
    for name, frame in (
        ("summary", reports.prediction_summary(scored)),
        ("error_buckets", reports.error_buckets(scored)),
        ("best", reports.best_predictions(scored)),
        ("worst", reports.worst_predictions(scored)),
    ):
        frame.coalesce(1).write.mode("overwrite").json(f"{path}/{name}")
        rows = [r.asDict() for r in frame.collect()]
        out[name] = rows
        log.info("%s: %s", name, json.dumps(rows, default=str))
    return out


def stored_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted model, load it back and list its coefficients."""
    pre, model = _trained(spark, folder)
    path = run_dir(spark, "model")
    model_store.save_model(spark, model.weights, pre.features.slots, path)
    return model_store.coefficient_table(model_store.load_model(spark, path))


def stored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Save the test predictions, overwriting, and read them back."""
    _, _, scored = _scored(spark, folder)
    path = run_dir(spark, "predictions")
    predictions_store.save_predictions(scored, path)
    return predictions_store.load_predictions(spark, path)


# ------------------------------------------------------------------ reports


def _test_scored(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return _scored(spark, folder, keep)[2]


def error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative share of test rows by absolute error, with the median and
    90th-percentile positions marked."""
    return reports.error_cdf(_test_scored(spark, folder))


def best(spark: SparkSession, folder: str) -> DataFrame:
    """The five test predictions with the smallest absolute error."""
    return reports.best_predictions(_test_scored(spark, folder))


def worst(spark: SparkSession, folder: str) -> DataFrame:
    """The five test predictions with the largest absolute error, listed in
    ascending order of error."""
    return reports.worst_predictions(_test_scored(spark, folder))


def first_predictions(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` test predictions by item id (20 for a console view,
    500 for a scatter view)."""
    return reports.prediction_sample(_test_scored(spark, folder), n)


def largest_weights(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The k weights largest in absolute value (intercept excluded), named.

    Magnitudes are rounded to 9 places before ranking so that numerically
    equal weights (two slots carrying the same information) tie, and ties
    go to the earlier slot.
    """
    coef = stored_model(spark, folder).where(F.col("position") > 0)
    key = F.round(F.abs(F.col("weight")), 9)
    ranked = reports.ranked(coef, [key.desc(), F.col("position").asc()], k, ["position", "feature", "weight"])
    return ranked.withColumn("abs_weight", F.abs(F.col("weight")))


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, RMSE, MAE and MAPE of the scored test rows."""
    return reports.prediction_summary(_test_scored(spark, folder))


def buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of absolute errors in six dollar ranges, empty ranges listed."""
    return reports.error_buckets(_test_scored(spark, folder))


def residuals(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Histogram of predicted minus actual, with the mean residual."""
    scored = _test_scored(spark, folder)
    d = F.col("predicted_price") - F.col("actual_price")
    return reports.histogram(scored.select(d.alias("_r")), "_r", bins, extra={"mean_residual": F.avg("_v")})


def abs_errors(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Histogram of absolute errors, with the mean absolute error."""
    scored = _test_scored(spark, folder)
    return reports.histogram(scored, "error", bins, extra={"mae": F.avg("_v")})


def price_band_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of test predictions by band of actual price."""
    return reports.error_by_price_band(_test_scored(spark, folder))


def fit_line(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of predicted on actual price, with the joint range
    and error figures for a scatter view."""
    return reports.actual_vs_predicted_fit(_test_scored(spark, folder))


def graded_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE, MAE and R² graded good, fair or poor; RMSE's distance from 500."""
    return reports.metric_bands(_test_scored(spark, folder))


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One record of a training run: test metrics, row counts and shares,
    feature count and iterations."""
    pre, model, scored = _scored(spark, folder)
    return reports.run_summary(pre.processed, scored, pre.features.width, regression.ITERATIONS)


def brand_condition_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction errors by brand and condition on the test split.

    Brand and condition ride along with the scored rows, so no join is needed.
    """
    scored = _test_scored(spark, folder, keep=("brand", "condition"))
    d = F.col("predicted_price") - F.col("actual_price")
    return scored.groupBy("brand", "condition").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("error").alias("mae"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(d).alias("mean_residual"),
    )


def mispriced(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Processed listings whose price is over three deviations from the model."""
    pre, model = _trained(spark, folder)
    predicted = pre.processed.select(
        "item_id", "split", "price", dot_with("features", model.weights).alias("predicted_price")
    )
    return reports.mispriced_listings(predicted, threshold)


def forest_price_model(
    spark: SparkSession, folder: str, trees: int = 40, depth: int = 8, seed: int = 42
) -> DataFrame:
    """A random-forest price model on the same features and split, with the
    linear model's test figures beside it for comparison.

    Trained with MLlib's distributed random forest on the train split; rows
    are ``model, rmse, mae, r2, n`` for 'random_forest' and 'linear_gd'.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import RandomForestRegressor

    pre, model = _trained(spark, folder)
    data = pre.processed.select("item_id", "split", "price", array_to_vector("features").alias("fv"))
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    forest = RandomForestRegressor(
        featuresCol="fv", labelCol="price", numTrees=trees, maxDepth=depth, seed=seed, predictionCol="predicted_price"
    ).fit(train)
    scored = forest.transform(test).select(F.col("price").alias("actual_price"), "predicted_price")
    rf = scored.agg(*regression.metric_aggs()).select(F.lit("random_forest").alias("model"), "*")
    linear = pipeline.score_split(pre.processed, model.weights, "test").agg(*regression.metric_aggs())
    return rf.unionByName(linear.select(F.lit("linear_gd").alias("model"), "*"))

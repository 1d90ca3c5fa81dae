"""Model jobs: features, split, balancing, the two forest recipes, scoring and importances.

Script recipe: labels at k = 0.5, five numeric features plus indicators, an exact seeded 80/20
split, SMOTE on the training rows, a 150-tree forest of depth 12, threshold 0.20.
Notebook recipe: curated labels at k = 0.3, seven numeric features, the same split, class
weights instead of synthetic rows, 200 trees of depth 10 with at least 2 rows per leaf, and a
threshold chosen by F1.

Labelled and encoded rows are written to the shared folder before they are used several
times, so the cleaning and labelling plans run once per job.
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episcope.operators import features as X
from episcope.operators import metrics as E
from episcope.operators import model as ML
from episcope.operators import sampling as S
from episcope.operators.explain import explain_scores, forest_leaves
from episcope.operators.labels import surge_labels
from episcope.plans.cleaning import curated_frame, processed_frame, read_processed_reports
from episcope.plans.reports import LABEL_SURGES_CURATED_SQL, forecast_horizon_labels, label_surges_time_split
from episcope.sources.storage import dataset_dir, latest_version, new_version_path, publish, stored

log = logging.getLogger("episcope")

SEED = 42
TEST_SIZE = 0.2


def _labelled(spark: SparkSession, data_dir: str, curated: bool) -> DataFrame:
    if curated:
        return surge_labels(stored(curated_frame(spark, data_dir), "model_rows"), k=0.3, fill_std=False)
    return surge_labels(read_processed_reports(spark, data_dir), k=0.5, fill_std=True)


def encoded_reports(spark: SparkSession, data_dir: str, curated: bool = False):
    """Labelled reports as compact features: (encoder, names, encoded rows, numeric columns)."""
    numeric = X.NOTEBOOK_NUMERIC if curated else X.SCRIPT_NUMERIC
    labelled = stored(_labelled(spark, data_dir, curated), "model_rows")
    encoder = X.fit_encoder(labelled)
    names = X.feature_names(encoder, numeric)
    encoded = stored(X.encode_compact(encoder, labelled, numeric), "model_rows")
    return encoder, names, encoded, numeric


def split_reports(spark: SparkSession, data_dir: str, curated: bool = False):
    encoder, names, encoded, numeric = encoded_reports(spark, data_dir, curated)
    split = stored(S.stratified_split(encoded, TEST_SIZE, SEED), "model_rows")
    return encoder, names, split, numeric


def log_frame(title: str, df: DataFrame) -> None:
    # Evaluation tables are small: a few rows each.
    log.info("%s:\n%s", title, "\n".join(str(r.asDict()) for r in df.collect()))


# ---------------------------------------------------------------- queries


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reports as (record_id, label, features) with the script's feature layout."""
    encoder, names, encoded, _ = encoded_reports(spark, data_dir)
    log.info("feature names: %s", names)
    return X.expand(encoder, encoded).select("record_id", "label", "features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, split, _ = split_reports(spark, data_dir)
    return split.select("record_id", "label", "split")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge and normal rows in each part of the curated split, zero counts included."""
    _, _, split, _ = split_reports(spark, data_dir, curated=True)
    counts = split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(s, y) for s in ("train", "test") for y in (0, 1)], "split string, label int")
    rows = cells.join(F.broadcast(counts), ["split", "label"], "left").withColumn("rows", F.coalesce("n", F.lit(0)))
    total = F.sum("rows").over(Window.partitionBy("split"))
    share = F.when(total > 0, F.col("rows") / total)
    return rows.select("split", "label", F.col("rows").cast("bigint").alias("rows"), share.alias("share"))


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    encoder, _, split, numeric = split_reports(spark, data_dir)
    train = split.where(F.col("split") == "train")
    return X.expand(encoder, S.smote(train, k=5, seed=SEED, n_numeric=len(numeric)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, split, _ = split_reports(spark, data_dir, curated=True)
    return S.class_weights(split.where(F.col("split") == "train"))


def _evaluate(spark: SparkSession, scored: DataFrame, names, forest, top_n: int, curves_dir: str | None = None):
    log_frame("accuracy", E.accuracy(scored))
    log_frame("confusion matrix", E.confusion_matrix(scored))
    log_frame("classification report", E.classification_report(scored))
    log_frame("ROC AUC", E.roc_auc(scored))
    if curves_dir:  # as long as the distinct scores, so they are tables, not log lines
        log.info("ROC curve: %s", publish(E.roc_curve(scored), f"{curves_dir}/roc_curve"))
        log.info("precision-recall curve: %s", publish(E.pr_curve(scored), f"{curves_dir}/pr_curve"))
    log_frame("feature importances", ML.importances(spark, forest, names).limit(top_n))


def _model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return dataset_dir(spark, data_dir, "models", name)


def train_surge_forest(spark: SparkSession, data_dir: str, evaluate: bool = True) -> DataFrame:
    """Script model job: SMOTE-balanced 150-tree forest; scores the test split at 0.20."""
    encoder, names, split, numeric = split_reports(spark, data_dir)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    balanced = X.as_vectors(encoder, S.smote(train, k=5, seed=SEED, n_numeric=len(numeric)))
    forest = ML.fit_forest(balanced, trees=150, depth=12, seed=SEED)
    ML.save_model(spark, encoder, forest, names, new_version_path(_model_dir(spark, data_dir, "surge_forest")))
    scored = _scored(forest, encoder, test)
    scored = stored(scored.select("record_id", "label", "score", "prediction"), "model_rows")
    if evaluate:
        _evaluate(spark, scored, names, forest, top_n=10)
    return scored


def train_weighted_surge_forest(spark: SparkSession, data_dir: str, evaluate: bool = True) -> DataFrame:
    """Notebook model job: class-weighted 200-tree forest with an F1-tuned threshold."""
    encoder, names, split, _ = split_reports(spark, data_dir, curated=True)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    weights = S.class_weights(train)
    weighted = train.join(F.broadcast(weights.select("label", "weight")), "label")
    forest = ML.fit_forest(X.as_vectors(encoder, weighted), trees=200, depth=10, min_leaf=2, seed=SEED, weight_col="weight")
    ML.save_model(
        spark, encoder, forest, names, new_version_path(_model_dir(spark, data_dir, "weighted_surge_forest"))
    )
    scores = stored(ML.surge_probability(forest, X.as_vectors(encoder, test)).select("record_id", "label", "score"), "model_rows")
    grid = E.threshold_f1(scores)
    chosen = grid.where("chosen").first()["threshold"]
    if evaluate:
        log_frame("F1 per threshold", grid)
    scored = E.apply_threshold(scores, chosen)
    if evaluate:
        _evaluate(spark, scored, names, forest, top_n=15, curves_dir=dataset_dir(spark, data_dir, "curves"))
    return scored


def _fitted(encoder, train: DataFrame, *fits):
    """A model per ``fits``, all fitted to the same balanced compact rows, or the only label among the rows
    in place of each if there is just one."""
    counts = S.label_counts(train)
    if len(counts) < 2:
        return [float(next(iter(counts), 0))] * len(fits)
    balanced = X.as_vectors(encoder, S.smote(train, k=5, seed=SEED, n_numeric=len(X.SCRIPT_NUMERIC)))
    return [fit(balanced) for fit in fits]


def _scored(model, encoder, rows: DataFrame) -> DataFrame:
    """Compact rows with all features, score and prediction."""
    rows = X.as_vectors(encoder, rows)
    scores = rows.withColumn("score", F.lit(model)) if isinstance(model, float) else ML.surge_probability(model, rows)
    return E.apply_threshold(scores, E.DEFAULT_THRESHOLD)


def compare_surge_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest against boosted trees, on months that neither has seen."""
    rows = X.complete_rows(label_surges_time_split(spark, data_dir).where("split is not null"))
    rows = stored(rows, "model_rows")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    encoder = X.fit_encoder(train)
    train, test = (stored(X.encode_compact(encoder, part), "model_rows") for part in (train, test))
    results = []
    models = _fitted(encoder, train, ML.fit_forest, ML.fit_boosted)
    for name, model in zip(("forest", "boosted"), models, strict=True):
        scored = _scored(model, encoder, test).select(F.lit(name).alias("model"), "record_id", "label", "score", "prediction")
        results.append(stored(scored, "model_rows"))
        reports = (("accuracy", E.accuracy), ("confusion matrix", E.confusion_matrix), ("classification report", E.classification_report))
        for title, report in (*reports, ("ROC AUC", E.roc_auc)):
            log_frame(f"{name}: {title}", report(results[-1]))
    return results[0].union(results[1])


def _current_forecasts(spark: SparkSession, data_dir: str):
    """Each current series' newest open report with features and score, the encoder, and the forest's
    folder (None if all settled reports have one label, which is then every score)."""
    labelled = stored(forecast_horizon_labels(spark, data_dir), "model_rows")
    encoder = X.fit_encoder(labelled)
    about = labelled.select("record_id", "district", "disease", "date", "horizon_start", "horizon_end")
    rows = stored(X.encode_compact(encoder, labelled).join(about, "record_id"), "model_rows")
    settled = F.col("horizon_end") <= F.lit(labelled.agg(F.max("date")).first()[0]).cast("date")
    [model], path = _fitted(encoder, rows.where(settled), ML.fit_forest), None
    if not isinstance(model, float):
        path = new_version_path(_model_dir(spark, data_dir, "horizon_forest"))
        ML.save_model(spark, encoder, model, X.feature_names(encoder), path)
    latest = F.max_by(F.struct("record_id", "date", "horizon_start", "horizon_end", "features", "indicators"), F.struct("date", "record_id"))
    current = rows.where(~settled & F.col("district").isNotNull() & F.col("disease").isNotNull())
    current = current.groupBy("district", "disease").agg(latest.alias("r")).select("district", "disease", "r.*")
    return _scored(model, encoder, current), encoder, path


def forecast_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a surge two to four weeks ahead, for each series with an open report.

    The forest learns from all reports whose outlook had ended by the latest report date.
    """
    scored, _, _ = _current_forecasts(spark, data_dir)
    columns = ["district", "disease", "record_id", "date", "horizon_start", "horizon_end", "score", "prediction"]
    return scored.select(*columns).orderBy(F.desc("score"), "district", "disease")


def explain_surge_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each measure, the district and the disease raised or lowered every surge forecast."""
    scored, encoder, path = _current_forecasts(spark, data_dir)
    rows = stored(scored.select("district", "disease", "record_id", "score", vector_to_array("features").alias("features")), "forecasts")
    names = [*X.SCRIPT_NUMERIC, *X.CATEGORICAL]
    columns = ["district", "disease", "record_id", "feature", "contribution", "base", "score"]
    if path is None:
        every = rows.withColumn("feature", F.explode(F.array(*map(F.lit, names))))
        return every.withColumns({"contribution": F.lit(0.0), "base": F.col("score")}).select(*columns)
    levels = [len(indexer.labelsArray[0]) for indexer in encoder.stages[: len(X.CATEGORICAL)]]
    sizes = [1] * len(X.SCRIPT_NUMERIC) + levels
    group = [i for i, size in enumerate(sizes) for _ in range(size)]
    # A row's explanation visits every leaf of the forest, so rows are spread over all cores.
    spread = rows.repartition(spark.sparkContext.defaultParallelism, "record_id")
    return explain_scores(spread, forest_leaves(spark, f"{path}/forest"), names, group).select(*columns)


def _saved_or_trained(spark: SparkSession, data_dir: str):
    model_dir = _model_dir(spark, data_dir, "surge_forest")
    try:
        path = latest_version(spark, model_dir)
    except FileNotFoundError:
        train_surge_forest(spark, data_dir, evaluate=False)
        path = latest_version(spark, model_dir)
    return ML.load_model(spark, path)


def score_reports_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score processed reports with the newest saved script forest (trained first if none).

    Districts or diseases the model has not seen get all-zero indicators; reports missing a
    numeric feature cannot be scored and are left out.
    """
    encoder, forest, _ = _saved_or_trained(spark, data_dir)
    processed = processed_frame(spark, data_dir, rolling=False)
    rows = X.as_vectors(encoder, X.encode_compact(encoder, processed, X.SCRIPT_NUMERIC, label=None))
    scored = ML.surge_probability(forest, rows)
    return E.apply_threshold(scored, E.DEFAULT_THRESHOLD).select("record_id", "score", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named impurity importances of the newest saved script forest, largest first."""
    _, forest, names = _saved_or_trained(spark, data_dir)
    return ML.importances(spark, forest, names)


# ---------------------------------------------------------------- reference SQL (DuckDB)


CLASS_WEIGHTS_SQL = (
    "WITH e AS (SELECT surge AS label FROM ("
    + LABEL_SURGES_CURATED_SQL
    + ") WHERE temp_celsius IS NOT NULL AND rainfall_mm IS NOT NULL AND leaf_area_index IS NOT NULL "
    "AND mon IS NOT NULL AND cases IS NOT NULL AND cases_4wk_avg IS NOT NULL AND density_per_sqkm IS NOT NULL), "
    """c AS (SELECT label, count(*) AS n FROM e GROUP BY label),
t AS (SELECT ceil(0.2 * sum(n)) AS test FROM c),
q AS (SELECT label, n, floor(0.2 * n) AS fl, 0.2 * n - floor(0.2 * n) AS rem FROM c),
r AS (SELECT q.*, row_number() OVER (ORDER BY rem DESC, label) AS rr FROM q),
z AS (SELECT r.label, r.n - r.fl - CASE WHEN rr <= t.test - (SELECT sum(fl) FROM q) THEN 1 ELSE 0 END AS train
      FROM r, t)
SELECT label::INTEGER AS label, train::BIGINT AS rows, (SELECT sum(train) FROM z) / (2.0 * train) AS weight
FROM z ORDER BY label"""
)

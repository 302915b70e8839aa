"""Jobs over model outputs (fold scores, importances) and the labelled survey.

Scores of an earlier five-fold release are evaluated on the holdout, averaged
into test predictions and exported; importances are ranked; the survey is
balanced, split into fit and holdout parts, and the fit rows dealt into folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.operators.evaluation import (
    calibrate,
    ensemble_scores,
    mean_auc,
    mean_score_per_key,
    roc_auc,
    roc_curve,
    top_feature_importance,
)
from satscope.operators.sampling import holdout_split, kfold_assign, upsample_minority
from satscope.plans.study_jobs import train_subscriber_months
from satscope.session import shared_root
from satscope.sources.checkpoint import load_table, place_name, save_table
from satscope.sources.schemas import KEY, LABEL, MONTH
from satscope.sources.tables import read_table


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout fold scores labelled from the train survey: (fold, score, label)."""
    scores = read_table(spark, data_dir, "fold_scores").where(F.col("split") == "holdout")
    labels = read_table(spark, data_dir, "subs_csi_train").where(F.col(LABEL).isNotNull())
    return scores.join(labels.select(KEY, F.col(LABEL).alias("label")), KEY).select("fold", "score", "label")


def holdout_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(holdout_scores(spark, data_dir))


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(holdout_scores(spark, data_dir))


def holdout_mean_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_auc(roc_auc(holdout_scores(spark, data_dir)))


def test_month_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold score per test subscriber and month."""
    scores = read_table(spark, data_dir, "fold_scores").where(F.col("split") == "test")
    return ensemble_scores(scores, [KEY, MONTH])


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One predicted probability per test subscriber: mean over months of the fold mean."""
    return mean_score_per_key(test_month_ensemble(spark, data_dir), KEY, "score", "predicted_CSI")


def subscriber_scores(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """(SK_ID, score) of each subscriber in a split of the fold scores, to nine decimals."""
    scores = read_table(spark, data_dir, "fold_scores").where(F.col("split") == split)
    means = mean_score_per_key(ensemble_scores(scores, [KEY, MONTH]), KEY, "score", "score")
    return means.select(KEY, F.round("score", 9).alias("score"))


def calibrated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores as probabilities that match how often holdout subscribers with such scores were dissatisfied."""
    survey = read_table(spark, data_dir, "subs_csi_train").where(F.col(LABEL).isin(0, 1)).select(KEY, F.col(LABEL).alias("label"))
    labelled = subscriber_scores(spark, data_dir, "holdout").join(survey, KEY)
    return calibrate(subscriber_scores(spark, data_dir, "test"), labelled)


def export_predictions(predictions: DataFrame, path: str) -> DataFrame:
    """Write headed CSV predictions in ascending key order and read them back.

    The sort is a range-partitioned distributed sort, so part files are in
    key order and each is sorted; every part carries the header.  A rewrite
    commits a new version, which readers see in one step.
    """
    ordered = predictions.select(KEY, "predicted_CSI").orderBy(KEY)
    save_table(ordered, path, fmt="csv", header="true")
    return load_table(predictions.sparkSession, path)


def exported_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions as CSV, in one place for each input folder; a new export replaces the last."""
    path = f"{shared_root(spark)}/satscope/predictions/{place_name(spark, data_dir)}"
    return export_predictions(test_predictions(spark, data_dir), path)


def ranked_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_feature_importance(read_table(spark, data_dir, "fold_importances"), top=100)


def balanced_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled survey with class 1 drawn up to the size of class 0 (seed 123)."""
    survey = read_table(spark, data_dir, "subs_csi_train")
    return upsample_minority(survey, LABEL, order_by=[KEY], seed=123)


def survey_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit or holdout part for each labelled subscriber: the largest fifth of keys is held out."""
    survey = read_table(spark, data_dir, "subs_csi_train").where(F.col(LABEL).isNotNull())
    return holdout_split(survey, KEY, 0.2)


def fit_row_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded folds over the fit part's subscriber-month roll-up rows."""
    parts = survey_holdout_split(spark, data_dir)
    rollup = train_subscriber_months(spark, data_dir).select(KEY, MONTH)
    fit = rollup.join(parts.where(F.col("part") == "fit").select(KEY), KEY, "left_semi")
    return kfold_assign(fit, [KEY, MONTH], k=5, seed=255).select(KEY, MONTH, "fold")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_HOLDOUT_POINTS = (
    "WITH h AS (SELECT f.fold, f.score, t.CSI AS label FROM fold_scores f JOIN subs_csi_train t "
    "ON f.SK_ID = t.SK_ID WHERE f.split = 'holdout' AND t.CSI IS NOT NULL), "
    "p AS (SELECT fold, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, "
    "sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg FROM h GROUP BY fold, score), "
    "c AS (SELECT *, sum(pos) OVER (PARTITION BY fold ORDER BY score DESC) AS cum_pos, "
    "sum(neg) OVER (PARTITION BY fold ORDER BY score DESC) AS cum_neg, "
    "sum(pos) OVER (PARTITION BY fold) AS n_pos, sum(neg) OVER (PARTITION BY fold) AS n_neg FROM p) "
)

HOLDOUT_ROC_CURVE_SQL = (
    _HOLDOUT_POINTS
    + "SELECT fold, score AS threshold, CASE WHEN n_neg > 0 THEN cum_neg / n_neg END AS fpr, "
    "CASE WHEN n_pos > 0 THEN cum_pos / n_pos END AS tpr FROM c"
)

_PER_FOLD_AUC = (
    "SELECT fold, CAST(any_value(n_pos) AS BIGINT) AS n_pos, CAST(any_value(n_neg) AS BIGINT) AS n_neg, "
    "CASE WHEN any_value(n_pos) > 0 AND any_value(n_neg) > 0 THEN "
    "sum(pos * (n_neg - cum_neg + neg / 2.0)) / (any_value(n_pos) * any_value(n_neg)) END AS auc "
    "FROM c GROUP BY fold"
)

HOLDOUT_ROC_AUC_SQL = _HOLDOUT_POINTS + _PER_FOLD_AUC

HOLDOUT_MEAN_AUC_SQL = (
    _HOLDOUT_POINTS.rstrip() + f", a AS ({_PER_FOLD_AUC}) "
    "SELECT CAST(count(auc) AS BIGINT) AS n_folds, avg(auc) AS mean_auc FROM a"
)

TEST_MONTH_ENSEMBLE_SQL = (
    "SELECT SK_ID, SNAP_DATE_month, CAST(count(*) AS BIGINT) AS n_models, avg(score) AS score "
    "FROM fold_scores WHERE split = 'test' GROUP BY SK_ID, SNAP_DATE_month"
)

TEST_PREDICTIONS_SQL = (
    f"SELECT SK_ID, avg(score) AS predicted_CSI FROM ({TEST_MONTH_ENSEMBLE_SQL}) GROUP BY SK_ID"
)

RANKED_IMPORTANCES_SQL = (
    "WITH f AS (SELECT run_id, feature, avg(coalesce(importance, 0.0)) AS mean_importance, "
    "sum(coalesce(importance, 0.0)) AS sum_importance FROM fold_importances GROUP BY run_id, feature), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_importance DESC, feature ASC) AS m FROM f) "
    "SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY sum_importance DESC, feature ASC) "
    "AS INTEGER) AS rank, feature, mean_importance, sum_importance FROM k WHERE m <= 100"
)

SURVEY_HOLDOUT_SPLIT_SQL = (
    "WITH s AS (SELECT DISTINCT SK_ID FROM subs_csi_train WHERE CSI IS NOT NULL), "
    "n AS (SELECT count(*) AS n FROM s) "
    "SELECT SK_ID, CASE WHEN row_number() OVER (ORDER BY SK_ID) > n - (n + 4) // 5 THEN 'holdout' ELSE 'fit' END "
    "AS part FROM s, n"
)

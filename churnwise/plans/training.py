"""Training jobs: split, standardisation, coefficients, the training run, the leak-free
training run, and scoring with a reloaded model."""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions import scoring as S
from churnwise.operators import evaluation as ev
from churnwise.operators import explanations as ex
from churnwise.operators import features as feat
from churnwise.operators import model_selection as ms
from churnwise.operators import scoring as sc
from churnwise.operators import targeting as tg
from churnwise.operators import training as tr
from churnwise.plans.common import SNAPSHOT, output_dir, table, written
from churnwise.plans.evaluation import labelled_as_of
from churnwise.plans.features import as_of_features, training_set
from churnwise.plans.snapshot import modeling_snapshot
from churnwise.sources.files import read_csv, write_table
from churnwise.sources.models import load_model, save_model


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded stratified 80/20 split of the labelled set: rows, test rows and train rows per class."""
    tagged = tr.stratified_split(training_set(spark, base_dir))
    path = output_dir(spark, "stratified_split")
    write_table(tagged, path, key_first="customer_id")
    return written(spark, None, path).groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("holdout") == "test").alias("test_rows"),
        F.count_if(F.col("holdout") == "train").alias("train_rows"),
    )


def _train_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return training_set(spark, base_dir).where(F.col("split") == "train")


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-split mean, population std and scale of each model feature."""
    return tr.standardization(_train_rows(spark, base_dir))


def fit_churn_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients (standardised scale) of the L2 logistic regression fitted on the training split."""
    rows = _materialize(spark, _train_rows(spark, base_dir), "fit_rows")
    model = tr.fit_logistic(rows)
    rows.unpersist()
    return spark.createDataFrame(tr.coefficients(model), "term string, coefficient double")


def _materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write to the shared folder and read back: iterative fitting then rereads stored rows, not lineage."""
    path = output_dir(spark, name)
    write_table(df, path)
    return written(spark, None, path).persist()


def _evaluate(test_scored: DataFrame) -> DataFrame:
    conf = ev.confusion_metrics(test_scored)
    auc = ev.roc_auc(test_scored)
    return conf.select("*", auc.select("roc_auc").scalar().alias("roc_auc"))


def _scored(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    p = tr.model_probability(out)
    return out.select("label", p.alias("churn_probability"), S.predicted_class(p, inclusive=False).alias("predicted_class"))


def run_training(spark: SparkSession, rows: DataFrame, work_dir: str, holdout_col: str,
                 version: str | None = None, fallback: bool = False) -> DataFrame:
    """Fit on ``holdout_col == 'train'``, evaluate on 'test', save model and JSON metrics report.

    With ``fallback=True`` a failed fit saves a constant class-0 model, flagged in its metadata.
    """
    stored = _materialize(spark, rows, "training_rows")
    train = stored.where(F.col(holdout_col) == "train")
    test = stored.where(F.col(holdout_col) == "test")
    try:
        model = tr.fit_logistic(train)
        used_fallback = False
    except Exception:
        if not fallback:
            raise
        model, used_fallback = tr.fallback_model(), True
    model_version = save_model(spark, model, work_dir, version, fallback=used_fallback)
    metrics = _evaluate(_scored(model, test))
    sizes = stored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(holdout_col) == "train").alias("n_train"),
        F.count_if(F.col(holdout_col) == "test").alias("n_test"),
        F.count_if((F.col(holdout_col) == "test") & (F.col("label") == 1)).alias("test_positives"),
    )
    report = sizes.select(
        "*", *[metrics.select(c).scalar().alias(c) for c in ("accuracy", "precision", "recall", "f1_score", "roc_auc")]
    )
    out = report.withColumn("model_version", F.lit(model_version)).withColumn("fallback", F.lit(used_fallback))
    write_table(out, os.path.join(work_dir, "metrics.json"), fmt="json")
    stored.unpersist()
    return written(spark, None, os.path.join(work_dir, "metrics.json"), fmt="json")


def train_churn_model(spark: SparkSession, base_dir: str, fallback: bool = False, model_dir: str | None = None) -> DataFrame:
    """The training run: all-history features, seeded stratified hold-out, fit, metrics, saved model.

    With ``fallback``, any failure (too few rows, a single class, missing tables) saves a constant class-0
    model instead, flagged as such. It has no metrics, so there are no rows then.
    """
    path = model_dir or output_dir(spark, "churn_model")
    try:
        report = run_training(spark, tr.stratified_split(training_set(spark, base_dir)), path, "holdout")
    except Exception:
        if not fallback:
            raise
        logging.getLogger(__name__).exception("training failed; saving the fallback model")
        save_model(spark, tr.fallback_model(), path, fallback=True)
        report = spark.createDataFrame([], "n_rows long, n_train long, n_test long, test_positives long, accuracy double, "
                                           "precision double, recall double, f1_score double, roc_auc double")
    return report.select(
        F.col("n_rows").cast("long"), F.col("n_train").cast("long"), F.col("n_test").cast("long"),
        F.col("test_positives").cast("long"), "accuracy", "precision", "recall", "f1_score", "roc_auc",
    )


def train_churn_model_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leak-free training run on as-of-snapshot features with the supplied train and test splits."""
    rows = labelled_as_of(spark, base_dir)
    report = run_training(spark, rows, output_dir(spark, "churn_model_as_of"), "split")
    return report.select(
        F.col("n_train").cast("long"), F.col("n_test").cast("long"),
        "accuracy", "precision", "recall", "f1_score", "roc_auc",
    )


QUARTER_ENDS = tuple(_dt.date.fromisoformat(d) for d in (
    "2024-06-30", "2024-09-30", "2024-12-31", "2025-03-31", "2025-06-30", "2025-09-30"))


def churn_backtest(spark: SparkSession, base_dir: str, days: tuple[_dt.date, ...] = QUARTER_ENDS) -> DataFrame:
    """Retrain on each of ``days`` with what was known then, and test on the customers of the next one.

    A day whose model cannot be fitted is tested with the constant class-0 model instead and flagged.
    """
    orders, tickets = table(spark, base_dir, "order_lines"), table(spark, base_dir, "support_tickets")
    rows = _materialize(spark, feat.labelled_features_on(days, orders, tickets), "backtest_rows")
    sizes = {r["day"]: r for r in rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("label_rate")).collect()}
    report, scored = [], None
    for known, tested in zip(days, days[1:]):
        n_train = sizes[known]["n"] if known in sizes else 0
        model = tr.fallback_model()
        is_fallback = True
        if n_train >= config.MIN_TRAINING_ROWS and 0 < sizes[known]["label_rate"] < 1:
            try:
                model, is_fallback = tr.fit_logistic(rows.where(F.col("day") == F.lit(known))), False
            except Exception:
                logging.getLogger(__name__).exception("no model for %s", known)
        result = model.transform(rows.where(F.col("day") == F.lit(tested)))
        result = result.select(F.col("day").alias("test_date"), "label", tr.model_probability(result).alias("churn_probability"))
        scored = result if scored is None else scored.union(result)
        n_test, rate = (sizes[tested]["n"], sizes[tested]["label_rate"]) if tested in sizes else (0, None)
        report.append((tested, n_train, n_test, is_fallback, rate))
    quality = ev.rank_metrics(scored, ["test_date"]).select("test_date", "roc_auc", "average_precision")
    sized = spark.createDataFrame(report, "test_date date, n_train long, n_test long, is_fallback boolean, label_rate double")
    path = output_dir(spark, "churn_backtest")
    write_table(sized.join(quality, "test_date", "left"), path)
    rows.unpersist()
    return written(spark, None, path)


def select_snapshot_model(spark: SparkSession, snapshot: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Fit each candidate on the train rows of ``snapshot``, choose on the validation rows, report on the test rows.

    Saves the chosen model with its preparation and threshold, and beside it the report and each feature's
    importance.
    """
    path = model_dir or output_dir(spark, "snapshot_model")
    labelled = snapshot.where("churn_next_60d IS NOT NULL AND split IN ('train', 'validation', 'test')")
    rows = _materialize(spark, labelled.withColumn("label", F.col("churn_next_60d").cast("double")), "selection_rows")
    train = rows.where("split = 'train'").drop("label")
    prepare = ms.preparation(train)
    models, scored = {}, None
    for name, classifier in ms.candidates().items():
        models[name] = prepare.copy().setStages([*prepare.getStages(), classifier]).fit(rows.where("split = 'train'"))
        out = models[name].transform(rows)
        out = out.select(F.lit(name).alias("model"), "split", "label", tr.model_probability(out).alias("churn_probability"))
        scored = out if scored is None else scored.union(out)
    scored = _materialize(spark, scored, "selection_scores")
    sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    auc = {(r["model"], r["split"]): r["roc_auc"] for r in ev.rank_metrics(scored, ["model", "split"]).collect()}
    thresholds = {r["model"]: r["threshold"] for r in ev.best_f1_threshold(
        scored.where("split = 'validation'"), ["model"]).collect()}
    chosen = max(models, key=lambda m: auc.get((m, "validation")) or 0.0)
    report = []
    for name in models:
        threshold = thresholds.get(name, 0.5)
        test = scored.where((F.col("model") == name) & (F.col("split") == "test"))
        quality = ev.confusion_metrics(test.withColumn("predicted_class", (F.col("churn_probability") >= threshold).cast("int"))).first()
        report.append((name, *[sizes.get(s, 0) for s in ("train", "validation", "test")], auc.get((name, "validation")),
                       auc.get((name, "test")), threshold, quality["precision"], quality["recall"], name == chosen))
    save_model(spark, models[chosen], path, threshold=thresholds.get(chosen, 0.5))
    write_table(spark.createDataFrame(ms.feature_importance(models[chosen]), "feature string, importance double"), f"{path}/importance")
    write_table(spark.createDataFrame(
        report, "model string, n_train long, n_validation long, n_test long, validation_auc double, test_auc double, "
                "threshold double, test_precision double, test_recall double, selected boolean"), f"{path}/report")
    rows.unpersist()
    scored.unpersist()
    return written(spark, None, f"{path}/report")


def snapshot_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choose between a simple and a stronger churn classifier on the wide modelling snapshot."""
    return select_snapshot_model(spark, modeling_snapshot(spark, base_dir))


def explain_snapshot_scores(spark: SparkSession, snapshot: DataFrame, path: str) -> DataFrame:
    """Fit boosted trees on the train rows of ``snapshot`` and explain the score of each of its rows.

    Saves the model, the contributions and each feature's mean absolute contribution under ``path``.
    """
    train = _materialize(spark, snapshot.where("churn_next_60d IS NOT NULL AND split = 'train'").withColumn(
        "label", F.col("churn_next_60d").cast("double")), "explained_train_rows")
    prepare = ms.preparation(train.drop("label"))
    model = prepare.setStages([*prepare.getStages(), ms.candidates()["boosted_trees"]]).fit(train)
    train.unpersist()
    save_model(spark, model, path)
    nodes = spark.read.parquet(f"{path}/model/stages/*_{model.stages[-1].uid}/data")
    write_table(ex.score_contributions(model, nodes, snapshot), f"{path}/contributions")
    contributions = written(spark, None, f"{path}/contributions")
    write_table(contributions.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_absolute_contribution")), f"{path}/importance")
    return contributions


def churn_score_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each feature of the wide snapshot raised or lowered every customer's churn score."""
    return explain_snapshot_scores(spark, modeling_snapshot(spark, base_dir), output_dir(spark, "score_contributions"))


def rank_by_uplift(outcomes: DataFrame, customers: DataFrame, orders: DataFrame, tickets: DataFrame, path: str,
                   snapshot: _dt.date = SNAPSHOT) -> DataFrame:
    """Learn from campaign events up to ``snapshot`` and rank all customers by what a campaign would change then.

    Saves the models, the ranking and its gain on the later events under ``path``.
    """
    spark = outcomes.sparkSession
    events = tg.campaign_events(outcomes)
    known = _materialize(spark, tg.customers_on(
        events.where(F.col("event_day") <= F.lit(snapshot)), customers, orders, tickets), "campaign_events")
    models = tg.fit_folds(known)
    known.unpersist()
    for fold, model in models.items():
        save_model(spark, model, f"{path}/fold_{fold}")
    today = customers.select("customer_id", F.lit(snapshot).alias("day"))
    write_table(tg.predicted_uplift(models, tg.customers_on(today, customers, orders, tickets)), f"{path}/ranking")
    ranking = written(spark, None, f"{path}/ranking")
    write_table(tg.gain_curve(ranking, events.where(F.col("event_day") > F.lit(snapshot))), f"{path}/gain_curve")
    return ranking


def campaign_targeting(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customers by how much a retention campaign would raise their chance to convert."""
    return rank_by_uplift(*(table(spark, base_dir, name) for name in (
        "outcome_events", "customer_profiles", "order_lines", "support_tickets")), output_dir(spark, "campaign_targeting"))


def score_with_model_dir(spark: SparkSession, base_dir: str, model_dir: str) -> DataFrame:
    """Score as-of features with a saved model: rounded probability, class, tier, reasons, version."""
    loaded = load_model(spark, model_dir)
    features = as_of_features(spark, base_dir)
    transformed = loaded.model.transform(features)
    p = tr.model_probability(transformed)
    keep = ["customer_id", *config.FEATURES]
    scored = sc.score_explained(transformed.select(*keep, p.alias("_model_p")), probability=F.col("_model_p"), keep=keep)
    return scored.withColumn("model_version", F.lit(loaded.version))


def score_with_trained_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every active customer as of the snapshot with the model saved in ``model_dir``.

    Without a folder a model is trained first, on features as of the snapshot like those it scores.
    """
    if model_dir is None:
        model_dir = output_dir(spark, "churn_model_scoring")
        run_training(spark, labelled_as_of(spark, base_dir), model_dir, "split")
    return score_with_model_dir(spark, base_dir, model_dir)


def score_with_margin_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every active customer with a saved support-vector model, whose decision scores become probabilities."""
    path = output_dir(spark, "margin_model")
    rows = _materialize(spark, labelled_as_of(spark, base_dir, "train"), "margin_rows")
    save_model(spark, tr.fit_margin(rows), path)
    rows.unpersist()
    scored = load_model(spark, path).model.transform(as_of_features(spark, base_dir))
    keep = ["customer_id", *config.FEATURES, "decision_score"]
    scored = scored.withColumn("decision_score", vector_to_array(F.col("rawPrediction"))[1])
    return sc.score_explained(scored, probability=tr.model_probability(scored), keep=keep)


def train_from_csv(spark: SparkSession, folder: str, fallback: bool = False) -> DataFrame:
    """Fit the churn model on CSV files whose columns may have any names; returns its coefficients.

    ``folder`` holds ``order_lines.csv``, ``support_tickets.csv`` and ``churn_labels.csv``. Customer, amount and
    label columns are found by name. Without orders or tickets their features are 0; missing labels are an
    error. With ``fallback``, any failure saves a constant class-0 model instead, which has no coefficients.
    """
    path = output_dir(spark, "csv_model")
    try:
        orders, tickets = (read_csv(spark, f"{folder}/{name}.csv", required=False, infer=False)
                           for name in ("order_lines", "support_tickets"))
        if orders is not None:
            orders = feat.select_roles(orders)
            amount = F.col("gross_amount") if "gross_amount" in orders.columns else F.lit(None)
            orders = orders.select("customer_id", amount.cast("double").alias("gross_amount"), F.lit(None).alias("order_date"))
        labels = feat.select_roles(read_csv(spark, f"{folder}/churn_labels.csv", infer=False))
        labels = labels.where("split = 'train'").select("customer_id", F.col("label").cast("int").alias("churn_next_60d"), "split")
        if orders is None and tickets is None:
            tickets = labels.where(F.lit(False))
        features = feat.training_features(orders, tickets if tickets is None else feat.select_roles(tickets))
        rows = _materialize(spark, feat.training_set(labels, features), "csv_rows")
        model = tr.fit_logistic(rows)
        rows.unpersist()
    except Exception:
        if not fallback:
            raise
        save_model(spark, tr.fallback_model(), path, fallback=True)
        return spark.createDataFrame([], "term string, coefficient double")
    save_model(spark, model, path)
    return spark.createDataFrame(tr.coefficients(model), "term string, coefficient double")

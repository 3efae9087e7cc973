"""End-to-end jobs: monthly validation gate, training, batch scoring, review queues,
the fallback product-mean jobs and diagnostics.

Jobs take DataFrames and output folders.  Everything a later job needs -- findings,
the holdout, fitted models, the promotion verdict, predictions -- is written to the
shared work folder, which both cuts lineage (a lost executor recomputes from the written
table, not from the raw extracts) and connects jobs that run at different times.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from fillsight.functions.columns import clip01, fulfillment_rate
from fillsight.operators import diagnostics as D
from fillsight.operators import features as FE
from fillsight.operators import metrics as ME
from fillsight.operators import models as M
from fillsight.operators import quality as Q
from fillsight.operators import review as R
from fillsight.operators import splits as SP
from fillsight.session import together
from fillsight.sources import tables as S
from fillsight.functions.frames import local_frame

log = logging.getLogger(__name__)

SALES_ORDER = Q.REQUIRED_COLUMNS[Q.SALES]
GATE_MESSAGE = "Candidate model did not beat the baseline MAE by the required 10%."
DEPLOYMENT_STAGE = "staging"

REPORT_SCHEMA = ("model STRING, train_rows BIGINT, test_rows BIGINT, mae DOUBLE, rmse DOUBLE, "
                 "r2 DOUBLE, risk_band_accuracy DOUBLE, critical_high_recall DOUBLE, "
                 "production_promotion_allowed BOOLEAN, block_reason STRING")
FALLBACK_REPORT_SCHEMA = ("model STRING, sales_rows BIGINT, train_rows BIGINT, test_rows BIGINT, "
                          "mae DOUBLE, rmse DOUBLE, risk_band_accuracy DOUBLE, "
                          "critical_high_recall DOUBLE, beats_baseline BOOLEAN")
PREDICTION_SCHEMA = ("SO_Number STRING, Product STRING, Pharmacy_Name STRING, "
                     "Quantity_Ordered DOUBLE, Unit_Price DOUBLE, predicted_fulfillment_rate DOUBLE, "
                     "predicted_risk_band STRING, estimated_shortfall_value DOUBLE, "
                     "review_required BOOLEAN, review_reason STRING")


# ---------------------------------------------------------------------------------------
# Validation gate


def validation_gate(spark: SparkSession, tables: dict[str, DataFrame], out: str
                    ) -> tuple[DataFrame, bool, dict[str, int]]:
    """Validate the extracts, write the findings and row counts, return the verdict."""
    findings, passed, counts = Q.validate_source_tables(tables)
    S.write_table(findings.coalesce(1), os.path.join(out, "findings"))
    S.write_manifest(spark, os.path.join(out, "row_counts"), counts)
    for r in findings.collect():
        log.warning("validation %s: %s", r["severity"], r["message"])
    return findings, passed, counts


# ---------------------------------------------------------------------------------------
# Training


def build_holdout(tables: dict[str, DataFrame], path: str, test_share: float = 0.2,
                  seed: int = 42) -> DataFrame:
    """Build the training set once, split it once, and write the split as a table."""
    spark = tables[Q.SALES].sparkSession
    if not S.path_exists(spark, os.path.join(path, "_SUCCESS")):
        dataset = FE.training_dataset(tables[Q.INVENTORY], tables[Q.PURCHASE_ORDERS],
                                      tables[Q.SALES])
        S.write_table(SP.random_holdout(dataset, test_share, seed), path)
    return spark.read.parquet(path)


def fit_candidate(holdout: DataFrame, approximate_medians: bool = False) -> PipelineModel:
    """Fit fill values and boosted trees on the train rows."""
    return M.fit_boosted(M.with_label(holdout.where(F.col("split") == "train")), approximate_medians)


def save_candidate(spark: SparkSession, model: PipelineModel, model_path: str, manifest_path: str) -> None:
    """Save a fitted candidate and its manifest."""
    model.write().overwrite().save(model_path)
    S.write_manifest(spark, manifest_path, {"stage": DEPLOYMENT_STAGE, "model": model_path,
                                            "production_promotion_allowed": None})


def load_model(spark: SparkSession, model_path: str) -> PipelineModel:
    """Load a saved candidate; a missing model is an error."""
    if not S.path_exists(spark, os.path.join(model_path, "metadata")):
        raise FileNotFoundError(f"no saved model at {model_path}")
    return PipelineModel.load(model_path)


def score_holdout(model: PipelineModel, holdout: DataFrame) -> DataFrame:
    """Test rows with ``actual`` (clipped target) and ``predicted`` (clipped prediction)."""
    test = holdout.where(F.col("split") == "test")
    return (model.transform(test)
            .withColumn("actual", F.col(FE.TARGET))
            .withColumn("raw_prediction", F.col("prediction"))
            .withColumn("predicted", clip01(F.col("prediction"))))


def baseline_metrics(holdout: DataFrame) -> tuple[float | None, DataFrame]:
    """Training mean of the clipped target and its metrics on the test rows."""
    value = holdout.where(F.col("split") == "train").agg(F.avg(FE.TARGET)).first()[0]
    test = holdout.where(F.col("split") == "test").withColumn(
        "predicted", F.lit(value).cast("double"))
    return value, ME.five_metrics(test, FE.TARGET, "predicted")


def promotion_allowed(baseline_mae: float | None, candidate_mae: float | None) -> bool:
    """The candidate must beat the baseline MAE by 10% (strictly beat a zero baseline)."""
    if baseline_mae is None or candidate_mae is None:
        return False
    if baseline_mae <= 0:
        return candidate_mae < baseline_mae
    return candidate_mae <= 0.9 * baseline_mae


def training_report_job(spark: SparkSession, tables: dict[str, DataFrame], out: str, holdout_path: str,
                        model_path: str, manifest_path: str) -> DataFrame:
    """Validate, build and split the training set, fit baseline and candidate, gate.

    The holdout, the model and the manifest go where scoring and evaluation read them.  On a failed validation the findings are written and the report is empty.
    """
    findings, passed, counts = validation_gate(spark, tables, os.path.join(out, "validation"))
    if not passed:
        return local_frame(spark, [], REPORT_SCHEMA)
    holdout = build_holdout(tables, holdout_path)

    def candidate_metrics() -> Row:
        model = fit_candidate(holdout)
        return together(spark, lambda: ME.five_metrics(score_holdout(model, holdout), "actual", "predicted").first(),
                        lambda: save_candidate(spark, model, model_path, manifest_path))[0]

    c, b, split_counts = together(spark, candidate_metrics, lambda: baseline_metrics(holdout)[1].first(),
                                  lambda: {r["split"]: r["count"] for r in holdout.groupBy("split").count().collect()})
    allowed = promotion_allowed(b["mae"], c["mae"])
    reason = None if allowed else GATE_MESSAGE
    rows = []
    for name, m in (("baseline", b), ("candidate", c)):
        rows.append((name, split_counts.get("train", 0), split_counts.get("test", 0), m["mae"],
                     m["rmse"], m["r2"], m["risk_band_accuracy"], m["critical_high_recall"],
                     allowed, reason))
    report = local_frame(spark, rows, REPORT_SCHEMA)
    S.write_json_report(report, os.path.join(out, "metrics"))
    S.write_manifest(spark, manifest_path,
                     {"stage": DEPLOYMENT_STAGE, "model": model_path,
                      "production_promotion_allowed": allowed, "row_counts": counts})
    return report


# ---------------------------------------------------------------------------------------
# Batch scoring and the review queue


def score_lines(model: PipelineModel, inference: DataFrame,
                thresholds: R.Thresholds = R.DEFAULT) -> DataFrame:
    """Model predictions routed to review; keeps the inference columns."""
    scored = model.transform(inference).withColumn("predicted_fulfillment_rate",
                                                   clip01(F.col("prediction")))
    return R.add_prediction_context(scored, thresholds)


def batch_predictions_job(spark: SparkSession, tables: dict[str, DataFrame], model_path: str,
                          out: str, thresholds: R.Thresholds = R.DEFAULT) -> DataFrame:
    """Validate, build inference features, score every sales line, route, write.

    On a failed validation the findings and an empty predictions table are written.
    """
    predictions_path = os.path.join(out, "predictions")
    _, passed, _ = validation_gate(spark, tables, os.path.join(out, "validation"))
    if not passed:
        S.write_table(local_frame(spark, [], PREDICTION_SCHEMA), predictions_path)
        return spark.read.parquet(predictions_path)
    model = load_model(spark, model_path)
    inference = FE.inference_dataset(tables[Q.INVENTORY], tables[Q.PURCHASE_ORDERS],
                                     tables[Q.SALES])
    routed = score_lines(model, inference, thresholds).select(*R.PREDICTION_COLUMNS)
    # Counted while the predictions are written, without another pass.
    counts = Observation("scoring")
    observed = routed.observe(counts, F.count(F.lit(1)).alias("rows_scored"),
                              F.count_if(F.col("review_required")).alias("rows_flagged"))
    S.write_table(observed, predictions_path)
    summary = {k: int(v) for k, v in counts.get.items()}
    S.write_manifest(spark, os.path.join(out, "scoring_counts"), summary)
    log.info("batch scoring: %s", summary)
    return spark.read.parquet(predictions_path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Predictions as written; a missing table is an error; an empty reason reads as ''."""
    if not S.path_exists(spark, path):
        raise FileNotFoundError(f"no predictions at {path}")
    return spark.read.parquet(path).withColumn(
        "review_reason", F.coalesce(F.col("review_reason"), F.lit("")))


def review_queue_job(spark: SparkSession, predictions_path: str, out: str) -> DataFrame:
    """Flagged lines in queue order, written as CSV; returns the ordered queue."""
    queue = R.review_queue(read_predictions(spark, predictions_path)).orderBy(*R.queue_order())
    S.write_csv(queue, os.path.join(out, "review_queue"))
    return queue


def product_mean_context(tables: dict[str, DataFrame], thresholds: R.Thresholds = R.DEFAULT
                         ) -> DataFrame:
    """Every sales line scored by the product-mean model fitted on all sales, routed."""
    sales = tables[Q.SALES]
    lookup = M.fit_product_means(sales)
    lines = M.product_mean_predictions(
        sales.select("SO_Number", "Product", "Pharmacy_Name", "Quantity_Ordered", "Unit_Price"),
        lookup)
    lines = FE.join_product_features(lines, tables[Q.INVENTORY], tables[Q.PURCHASE_ORDERS])
    routed = R.add_prediction_context(lines, thresholds)
    return routed.select(*R.PREDICTION_COLUMNS, "inv_zero_stock_rate", "po_short_receipt_rate")


def ordered_queue(queue: DataFrame) -> DataFrame:
    """Add ``queue_position`` 1..n in queue order (ties broken by every column)."""
    rest = [c for c in queue.columns if c not in ("estimated_shortfall_value",
                                                   "predicted_fulfillment_rate", "SO_Number")]
    keyed = queue.withColumns({
        "_k1": F.col("estimated_shortfall_value").isNull(),
        "_k2": -F.col("estimated_shortfall_value"),
        "_k3": F.col("predicted_fulfillment_rate").isNull(),
        "_k5": F.col("SO_Number").isNull(),
    })
    order = ["_k1", "_k2", "_k3", "predicted_fulfillment_rate", "_k5", "SO_Number"] + rest
    positioned = SP.global_positions(keyed, order)
    return positioned.withColumnRenamed("position", "queue_position").drop(
        "_k1", "_k2", "_k3", "_k5")


def product_mean_review_queue_job(spark: SparkSession, tables: dict[str, DataFrame], out: str
                                  ) -> DataFrame:
    """Review queue from product-mean predictions and default rules, with positions."""
    queue = ordered_queue(R.review_queue(product_mean_context(tables)))
    queue = queue.select(*R.QUEUE_COLUMNS, "queue_position")
    S.write_csv(queue.orderBy("queue_position"), os.path.join(out, "review_queue"))
    return queue


# ---------------------------------------------------------------------------------------
# Fallback product-mean jobs


def fallback_split(sales: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """The positional holdout of the fallback jobs."""
    return SP.ordered_holdout(sales, SALES_ORDER, test_fraction)


def fit_fallback_lookup(sales: DataFrame, path: str) -> DataFrame:
    """Fit the product-mean lookup on the positional train rows and save it."""
    split = fallback_split(sales)
    lookup = M.fit_product_means(split.where(F.col("split") == "train"))
    S.write_table(lookup, path)
    return sales.sparkSession.read.parquet(path)


def load_lookup(spark: SparkSession, path: str) -> DataFrame:
    if not S.path_exists(spark, path):
        raise FileNotFoundError(f"no lookup model at {path}")
    return spark.read.parquet(path)


def product_mean_report_job(spark: SparkSession, sales: DataFrame, out: str) -> DataFrame:
    """Fallback training: gate on the first invalid line, split by order, fit, compare."""
    problem = Q.first_invalid_sale(sales).collect()
    if problem:
        log.warning("fallback training stopped: %s", problem[0]["message"])
        S.write_manifest(spark, os.path.join(out, "gate"), {"message": problem[0]["message"]})
        return local_frame(spark, [], FALLBACK_REPORT_SCHEMA)
    split = fallback_split(sales)
    lookup = M.fit_product_means(split.where(F.col("split") == "train"))
    S.write_table(lookup, os.path.join(out, "lookup"))
    lookup = spark.read.parquet(os.path.join(out, "lookup"))
    global_mean = lookup.where("scope = 'global'").first()["mean_rate"]
    test = split.where(F.col("split") == "test").withColumn("actual", fulfillment_rate())
    test = M.product_mean_predictions(test, lookup, round_to=None, out="candidate") \
        .withColumn("baseline", F.lit(global_mean).cast("double"))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    rows = []
    metrics = {}
    for name in ("baseline", "candidate"):
        reg = ME.regression_aggs(F.col("actual"), F.col(name), clip_predictions=False)
        bands = ME.band_aggs(F.col("actual"), F.col(name))
        metrics[name] = test.agg(reg[1], reg[2], bands[0], bands[2]).first()
    beats = (metrics["candidate"]["mae"] is not None and metrics["baseline"]["mae"] is not None
             and metrics["candidate"]["mae"] <= 0.9 * metrics["baseline"]["mae"])
    for name in ("baseline", "candidate"):
        m = metrics[name]
        rows.append((name, sum(counts.values()), counts.get("train", 0), counts.get("test", 0),
                     m["mae"], m["rmse"], m["risk_band_accuracy"], m["critical_high_recall"],
                     beats))
    report = local_frame(spark, rows, FALLBACK_REPORT_SCHEMA)
    S.write_json_report(report, os.path.join(out, "metrics"))
    return report


def product_mean_predictions_job(spark: SparkSession, sales: DataFrame, lookup_path: str,
                                 out: str) -> DataFrame:
    """Fallback scoring of every sales line; writes a text export."""
    lookup = load_lookup(spark, lookup_path)
    lines = M.product_mean_predictions(
        sales.select("SO_Number", "Product", "Pharmacy_Name", "Quantity_Ordered", "Unit_Price"),
        lookup)
    routed = R.add_prediction_context(lines, R.FALLBACK, clip_rate=False) \
        .select(*R.PREDICTION_COLUMNS)
    S.write_csv(S.export_predictions_text(routed), os.path.join(out, "predictions_csv"))
    return routed


# ---------------------------------------------------------------------------------------
# Diagnostics


def score_all_lines(tables: dict[str, DataFrame], holdout: DataFrame, model: PipelineModel, path: str) -> DataFrame:
    """Every sales line with its model inputs, target, prediction and review decision, scored once and saved.

    ``split`` says where a line stands in the holdout; lines without a target have none.
    """
    full = FE.training_dataset(tables[Q.INVENTORY], tables[Q.PURCHASE_ORDERS], tables[Q.SALES])
    unlabelled = full.where(F.col(FE.TARGET).isNull())
    routed = score_lines(model, holdout.unionByName(unlabelled, allowMissingColumns=True))
    context = [c for c in R.PREDICTION_COLUMNS if c not in holdout.columns]
    S.write_table(routed.select(*holdout.columns, *context), path)
    return full.sparkSession.read.parquet(path)


def model_diagnostics_job(spark: SparkSession, tables: dict[str, DataFrame], holdout: DataFrame,
                          model: PipelineModel, out: str) -> DataFrame:
    """All diagnostics sections of a saved candidate, as (section, item, value) rows."""
    lines = score_all_lines(tables, holdout, model, os.path.join(out, "scored"))
    test = lines.where("split = 'test'").withColumns({"actual": F.col(FE.TARGET), "predicted": F.col("predicted_fulfillment_rate")})
    full = lines.withColumn(FE.TARGET, F.col(SP.UNCLIPPED))

    def section(name: str, rows: DataFrame, item: Column, value: str) -> DataFrame:
        return rows.select(F.lit(name).alias("section"), item.alias("item"), F.col(value).alias("value"))

    group = F.concat_ws(":", "slice", "value")
    sections = [
        _long("metrics", ME.five_metrics(test, "actual", "predicted").drop("all_rows")),
        _long("target_distribution", D.target_distribution(full)),
        section("feature_correlations", D.feature_correlations(full), F.col("feature"), "correlation"),
        section("error_slices", D.error_slices(test), group, "mean_absolute_error"),
        section("worst_fulfillment_groups", D.worst_fulfillment_groups(full), group, "mean_fulfillment_rate"),
        section("review_summary", D.review_summary(lines), F.col("measure"), "value"),
    ]
    S.write_json_report(reduce(DataFrame.unionByName, sections), os.path.join(out, "diagnostics"))
    return spark.read.json(os.path.join(out, "diagnostics"), schema="section STRING, item STRING, value DOUBLE")


def _long(section: str, one_row: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
                      for c in one_row.columns])
    return one_row.select(F.inline(pairs)).select(F.lit(section).alias("section"), "item", "value")


"""Named queries: each takes a session and a data folder holding the extracts as
``<name>.parquet`` and returns a DataFrame.

The work a query leaves behind (findings, holdout, models, sinks, checkpoints) goes under
the shared work folder in a sub-folder keyed by the data files and the library's code,
so reruns over the same data and code reuse it, and neither changed data nor a changed
library reads stale results.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillsight.functions.columns import fulfillment_rate, risk_band as band_of
from fillsight.operators import features as FE
from fillsight.operators import models as M
from fillsight.operators import quality as Q
from fillsight.operators import review as R
from fillsight.operators import splits as SP
from fillsight.plans import jobs as J
from fillsight.plans import supply as SU
from fillsight.session import together, work_folder
from fillsight.sources import tables as S
from fillsight.functions.frames import local_frame


@lru_cache(maxsize=1)
def _code_digest() -> str:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(folder, f), "rb") as fh:
                    h.update(f.encode() + fh.read())
    return h.hexdigest()[:12]


# Session setting that separates the work of one run from another over the same data and
# code (for example a timing run that must not reuse fitted models).
RUN_TAG = "fillsight.run_tag"


def data_work(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """The work sub-folder for one data folder, this version of the code and the run tag."""
    tag = spark.conf.get(RUN_TAG, "") or ""
    key = hashlib.sha1("|".join((data_dir, tag, S.files_state(spark, data_dir))).encode()).hexdigest()[:12]
    return os.path.join(work_folder(spark), "fillsight", f"{key}-{_code_digest()}", *parts)


# Session setting that names a lasting folder for stream progress and sinks.  Without it they
# belong to one state of data and code, and a changed library starts its streams anew.
STREAM_FOLDER = "fillsight.stream_folder"


def stream_work(spark: SparkSession, data_dir: str, name: str) -> str:
    folder = spark.conf.get(STREAM_FOLDER, "")
    return os.path.join(folder, name) if folder else data_work(spark, data_dir, "streams", name)


def _sources(spark: SparkSession, data_dir: str, following_month: bool = False) -> dict[str, DataFrame]:
    return S.read_sources(spark, data_dir, following_month)


def _sales(spark, data_dir):
    return S.read_table(spark, data_dir, Q.SALES)


def _dataset(spark, data_dir) -> DataFrame:
    t = _sources(spark, data_dir)
    return FE.training_dataset(t[Q.INVENTORY], t[Q.PURCHASE_ORDERS], t[Q.SALES])


def _fit_set(spark, data_dir) -> DataFrame:
    return _dataset(spark, data_dir).where(F.col(FE.TARGET).isNotNull())


def _training_paths(spark, data_dir, following_month: bool = False) -> tuple[str, str, str]:
    """Holdout, model and manifest of a month, shared by training, evaluation and scoring."""
    base = data_work(spark, data_dir, "following_month" if following_month else "month")
    return tuple(os.path.join(base, name) for name in ("holdout", "model", "manifest"))


def _holdout(spark, data_dir) -> DataFrame:
    return J.build_holdout(_sources(spark, data_dir), _training_paths(spark, data_dir)[0])


def _candidate(spark, data_dir) -> PipelineModel:
    """The saved candidate for this data, fitted and saved on first use."""
    _, model_path, manifest_path = _training_paths(spark, data_dir)
    if S.path_exists(spark, manifest_path):
        return J.load_model(spark, model_path)
    model = J.fit_candidate(_holdout(spark, data_dir))
    J.save_candidate(spark, model, model_path, manifest_path)
    return model


def _product_mean_scored(spark, data_dir) -> DataFrame:
    """Every sales line: actual rate and the product-mean prediction (all sales, 6 places)."""
    sales = _sales(spark, data_dir)
    lookup = M.fit_product_means(sales)
    lines = sales.select("SO_Number", "Product", fulfillment_rate().alias("actual"))
    return M.product_mean_predictions(lines, lookup, out="predicted")


# --- data quality -------------------------------------------------------------------------

def check_required_columns(spark, data_dir):
    return Q.required_columns_report(_sources(spark, data_dir))


def check_non_empty(spark, data_dir):
    return Q.checks_of_kind(_sources(spark, data_dir), {"empty"})


def check_unique(spark, data_dir):
    return Q.checks_of_kind(_sources(spark, data_dir), {"duplicate"})


def check_non_negative(spark, data_dir):
    return Q.checks_of_kind(_sources(spark, data_dir), {"non_numeric", "negative"})


def check_positive(spark, data_dir):
    return Q.checks_of_kind(_sources(spark, data_dir), {"non_positive"})


def check_dates(spark, data_dir):
    return Q.checks_of_kind(_sources(spark, data_dir), {"invalid_date"})


def check_location_stock(spark, data_dir):
    return Q.checks_of_kind(_sources(spark, data_dir), {"location_stock"}, with_severity=True)


def check_date_order(spark, data_dir):
    return Q.checks_of_kind(_sources(spark, data_dir), {"date_order"})


def check_not_exceeding(spark, data_dir):
    return Q.checks_of_kind(_sources(spark, data_dir), {"over_quantity"})


def check_total(spark, data_dir):
    return Q.checks_of_kind(_sources(spark, data_dir), {"total_mismatch"})


def check_coverage(spark, data_dir):
    return Q.coverage_gaps(_sources(spark, data_dir)).select("coverage", "missing_key")


def validate_inventory(spark, data_dir):
    return Q.validate_table(S.read_table(spark, data_dir, Q.INVENTORY), Q.INVENTORY)


def validate_purchase_orders(spark, data_dir):
    return Q.validate_table(S.read_table(spark, data_dir, Q.PURCHASE_ORDERS), Q.PURCHASE_ORDERS)


def validate_sales(spark, data_dir):
    return Q.validate_table(_sales(spark, data_dir), Q.SALES)


def validate_cross_table(spark, data_dir):
    return Q.cross_table_findings(_sources(spark, data_dir))


def validate_all(spark, data_dir):
    findings, _, _ = J.validation_gate(spark, _sources(spark, data_dir),
                                       data_work(spark, data_dir, "validate_all"))
    return findings


def first_invalid_sale(spark, data_dir):
    return Q.first_invalid_sale(_sales(spark, data_dir))


def sales_quarantine(spark, data_dir):
    out = data_work(spark, data_dir, "sales_quarantine")
    judged = os.path.join(out, "judged")
    # Written once, so that the rows are not compared again for the second table.
    S.write_table(Q.quarantine_sales(_sales(spark, data_dir)), judged)
    rows = spark.read.parquet(judged)
    S.write_table(rows.where(F.col("quarantine_reason").isNull()), os.path.join(out, "clean"))
    S.write_table(rows.where(F.col("quarantine_reason").isNotNull()),
                  os.path.join(out, "quarantined"))
    return (spark.read.parquet(os.path.join(out, "clean"))
            .unionByName(spark.read.parquet(os.path.join(out, "quarantined"))))


# --- features ----------------------------------------------------------------------------

def sales_base(spark, data_dir):
    return FE.sales_base(_sales(spark, data_dir))


def inventory_measures(spark, data_dir):
    return FE.inventory_measures(S.read_table(spark, data_dir, Q.INVENTORY))


def group_mode(spark, data_dir):
    return FE.group_modes(S.read_table(spark, data_dir, Q.INVENTORY))


def inventory_features(spark, data_dir):
    return FE.inventory_features(S.read_table(spark, data_dir, Q.INVENTORY))


def purchase_measures(spark, data_dir):
    return FE.purchase_measures(S.read_table(spark, data_dir, Q.PURCHASE_ORDERS))


def purchase_features(spark, data_dir):
    return FE.purchase_features(S.read_table(spark, data_dir, Q.PURCHASE_ORDERS))


def training_dataset(spark, data_dir):
    return _dataset(spark, data_dir)


def inference_dataset(spark, data_dir):
    t = _sources(spark, data_dir)
    return FE.inference_dataset(t[Q.INVENTORY], t[Q.PURCHASE_ORDERS], t[Q.SALES])


def model_inputs(spark, data_dir):
    return FE.model_inputs(_dataset(spark, data_dir))


def product_context(spark, data_dir):
    t = _sources(spark, data_dir)
    path = data_work(spark, data_dir, "product_context")
    S.write_table(FE.product_context(t[Q.INVENTORY], t[Q.PURCHASE_ORDERS]), path)
    return spark.read.parquet(path)


# --- splits, preprocessing and models -----------------------------------------------------

def random_holdout(spark, data_dir):
    return _holdout(spark, data_dir).drop(SP.UNCLIPPED)


def ordered_holdout(spark, data_dir):
    return SP.ordered_holdout(_sales(spark, data_dir), J.SALES_ORDER)


def impute_features(spark, data_dir):
    fit = _fit_set(spark, data_dir)
    numeric, categorical = M.model_columns(fit)
    return local_frame(spark, M.fill_values(fit, numeric, categorical), M.FILL_SCHEMA)


def approx_impute_medians(spark, data_dir):
    fit = _fit_set(spark, data_dir)
    numeric, categorical = M.model_columns(fit)
    return local_frame(spark, M.fill_values(fit, numeric, categorical, approximate=True),
                                 M.FILL_SCHEMA)


def one_hot_encode(spark, data_dir):
    fit = _fit_set(spark, data_dir)
    _, categorical = M.model_columns(fit)
    return M.category_dictionary(fit, categorical)


def preprocess(spark, data_dir):
    fit = _fit_set(spark, data_dir)
    numeric, categorical = M.model_columns(fit)
    path = data_work(spark, data_dir, "category_dictionary")
    S.write_table(M.category_dictionary(fit, categorical), path)
    fills = M.fill_values(fit, numeric, categorical)
    return M.feature_vectors(fit, fills, spark.read.parquet(path)).select("SO_Number", "features")


def mean_baseline(spark, data_dir):
    holdout = _holdout(spark, data_dir)
    value, metrics = J.baseline_metrics(holdout)
    counts = holdout.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                         F.count_if(F.col("split") == "test").alias("test_rows"))
    return counts.crossJoin(metrics).select(
        "train_rows", "test_rows", F.lit(value).cast("double").alias("baseline_value"),
        "mae", "rmse", "r2", "risk_band_accuracy", "critical_high_recall")


def boosted_model(spark, data_dir):
    scored = J.score_holdout(_candidate(spark, data_dir), _holdout(spark, data_dir))
    return scored.select("SO_Number", "Product", "Pharmacy_Name",
                         F.col("actual").alias("fulfillment_rate"),
                         F.col("raw_prediction").alias("prediction"))


def product_mean_fit(spark, data_dir):
    path = data_work(spark, data_dir, "product_means")
    S.write_table(M.fit_product_means(_sales(spark, data_dir)), path)
    return spark.read.parquet(path)


def product_mean_predict(spark, data_dir):
    lookup = M.fit_product_means(_sales(spark, data_dir))
    requests = S.read_table(spark, data_dir, S.REQUEST_TABLE).select(
        "request_id", "received_at", "SO_Number", "Product")
    return M.product_mean_predictions(requests, lookup, round_to=None)


# --- evaluation ----------------------------------------------------------------------------

def risk_band(spark, data_dir):
    rate = fulfillment_rate()
    return _sales(spark, data_dir).select("SO_Number", "Product", rate.alias("fulfillment_rate"),
                                          band_of(rate).alias("actual_risk_band"))


# --- scoring, routing and queues --------------------------------------------------------------

def prediction_context(spark, data_dir):
    return J.product_mean_context(_sources(spark, data_dir))


# Session setting that names the review profile of batch scoring, one of ``review.PROFILES``.
REVIEW_PROFILE = "fillsight.review_profile"


def review_profile(spark: SparkSession) -> R.Thresholds:
    return R.PROFILES[spark.conf.get(REVIEW_PROFILE, "default")]


def training_report(spark, data_dir):
    return J.training_report_job(spark, _sources(spark, data_dir), data_work(spark, data_dir, "training"),
                                 *_training_paths(spark, data_dir))


def training_report_clean(spark, data_dir):
    """The training job over the following month, whose extracts pass validation."""
    return J.training_report_job(spark, _sources(spark, data_dir, True), data_work(spark, data_dir, "training_following"),
                                 *_training_paths(spark, data_dir, True))


def batch_predictions_clean(spark, data_dir):
    """Batch scoring of the following month with the model that its training job saved."""
    _, model_path, manifest_path = _training_paths(spark, data_dir, True)
    if not S.path_exists(spark, manifest_path):
        training_report_clean(spark, data_dir)
    return J.batch_predictions_job(spark, _sources(spark, data_dir, True), model_path,
                                   data_work(spark, data_dir, "batch_following"), review_profile(spark))


def batch_predictions(spark, data_dir):
    _, model_path, _ = _training_paths(spark, data_dir)
    return J.batch_predictions_job(spark, _sources(spark, data_dir), model_path,
                                   data_work(spark, data_dir, "batch"), review_profile(spark))


def review_queue(spark, data_dir):
    batch_predictions(spark, data_dir)
    return J.review_queue_job(spark, os.path.join(data_work(spark, data_dir, "batch"),
                                                  "predictions"),
                              data_work(spark, data_dir, "batch"))


def product_mean_review_queue(spark, data_dir):
    return J.product_mean_review_queue_job(spark, _sources(spark, data_dir),
                                           data_work(spark, data_dir, "product_mean_queue"))


def product_mean_report(spark, data_dir):
    return J.product_mean_report_job(spark, _sales(spark, data_dir),
                                     data_work(spark, data_dir, "fallback_training"))


def product_mean_predictions(spark, data_dir):
    sales = _sales(spark, data_dir)
    lookup_path = data_work(spark, data_dir, "fallback_scoring", "lookup")
    J.fit_fallback_lookup(sales, lookup_path)
    return J.product_mean_predictions_job(spark, sales, lookup_path,
                                          data_work(spark, data_dir, "fallback_scoring"))


def predictions_export(spark, data_dir):
    """The fallback predictions as exported text, read back from the written CSV."""
    product_mean_predictions(spark, data_dir)
    path = os.path.join(data_work(spark, data_dir, "fallback_scoring"), "predictions_csv")
    return S.read_csv_text(spark, path)


def review_queue_export(spark, data_dir):
    """The product-mean review queue as written for reviewers, read back from the CSV."""
    product_mean_review_queue(spark, data_dir)
    path = os.path.join(data_work(spark, data_dir, "product_mean_queue"), "review_queue")
    return S.read_csv_text(spark, path)


# --- diagnostics ---------------------------------------------------------------------------


def model_diagnostics(spark, data_dir):
    return J.model_diagnostics_job(spark, _sources(spark, data_dir), _holdout(spark, data_dir),
                                   _candidate(spark, data_dir),
                                   data_work(spark, data_dir, "diagnostics"))


# --- month change --------------------------------------------------------------------------


# --- names, stock and suppliers ---------------------------------------------------------------

def name_repair(spark, data_dir):
    return SU.name_repair_job(spark, _sources(spark, data_dir), data_work(spark, data_dir, "name_repair"))


def point_in_time_context(spark, data_dir):
    """The stock and supply facts of both months, as known when each request was placed."""
    months = [_sources(spark, data_dir, following) for following in (False, True)]
    inventory, orders = (months[0][table].unionByName(months[1][table]) for table in (Q.INVENTORY, Q.PURCHASE_ORDERS))
    return SU.point_in_time_job(spark, inventory, orders, S.read_table(spark, data_dir, S.REQUEST_TABLE),
                                data_work(spark, data_dir, "point_in_time"))


def supplier_followup(spark, data_dir):
    tables = _sources(spark, data_dir)
    return SU.supplier_followup_job(tables[Q.PURCHASE_ORDERS], tables[Q.SALES], data_work(spark, data_dir, "suppliers"))


# --- streams -------------------------------------------------------------------------------

SCORE_COLUMNS = ["request_id", "received_at", "SO_Number", "Product", "Pharmacy_Name",
                 "Quantity_Ordered", "Unit_Price", "predicted_fulfillment_rate",
                 "predicted_risk_band", "estimated_shortfall_value", "review_required",
                 "review_reason"]
SCORE_SCHEMA = ("request_id BIGINT, received_at TIMESTAMP, SO_Number STRING, Product STRING, Pharmacy_Name STRING, "
                "Quantity_Ordered DOUBLE, Unit_Price DOUBLE, predicted_fulfillment_rate DOUBLE, predicted_risk_band STRING, "
                "estimated_shortfall_value DOUBLE, review_required BOOLEAN, review_reason STRING")


def _static_context(spark, data_dir) -> DataFrame:
    path = data_work(spark, data_dir, "product_context")
    if not S.path_exists(spark, os.path.join(path, "_SUCCESS")):
        product_context(spark, data_dir)
    return spark.read.parquet(path)


# --- reference SQL -------------------------------------------------------------------------

_SQL_FOLDER = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql_names() -> list[str]:
    """Queries that have DuckDB reference SQL beside them (``sql/<name>.sql``)."""
    return sorted(f[:-4] for f in os.listdir(_SQL_FOLDER) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, over views named like the tables."""
    with open(os.path.join(_SQL_FOLDER, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()

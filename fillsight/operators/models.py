"""Preprocessing, the candidate boosted-tree model, the mean baseline and the
product-mean lookup model.

Fitted state is explicit: fill values (one number per numeric input), the category
dictionary (one row per training category), the tree ensemble, and one mean per product.
``feature_vectors`` joins the dictionary to the rows, so it may have any number of categories.
The candidate is one saved pipeline from model inputs to predictions; it knows only categories
frequent enough for a leaf.  Fill values are exact medians found by distributed rank selection,
never a per-task buffer of all values.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillsight.functions.columns import clip01, fulfillment_rate
from fillsight.functions.frames import local_frame
from fillsight.operators.boosting import INTERVALS, fit_trees, prediction_sql
from fillsight.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET
from fillsight.operators.quantiles import exact_medians
from fillsight.operators.splits import global_positions
from fillsight.session import together, work_folder

UNKNOWN = "UNKNOWN"

# Candidate model settings: absolute-error boosting, 80 trees of depth 2, learning rate
# 0.03, at least 30 rows per leaf.
BOOSTING = dict(lossType="absolute", maxIter=80, stepSize=0.03, maxDepth=2,
                minInstancesPerNode=30, seed=42)

FILL_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fill_value", T.DoubleType()),
    T.StructField("fill_text", T.StringType()),
])


def model_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """The numeric and categorical model inputs present in ``df``, in model order."""
    numeric = [c for c in NUMERIC_FEATURES if c in df.columns]
    categorical = [c for c in CATEGORICAL_FEATURES if c in df.columns]
    return numeric, categorical


def fill_values(train: DataFrame, numeric: list[str], categorical: list[str],
                approximate: bool = False, accuracy: int = 10_000) -> list[tuple]:
    """Fill rows (column_name, kind, fill_value, fill_text), exact medians by default.

    A numeric column without any value gets no row, which drops it from the model.  The
    approximate mode uses one ``percentile_approx`` pass (rank error about n / accuracy).
    """
    if approximate:
        row = train.agg(*[F.percentile_approx(F.nanvl(F.col(c).cast("double"),
                                                      F.lit(None).cast("double")),
                                              0.5, accuracy).alias(c)
                          for c in numeric]).first()
        medians = {c: row[c] for c in numeric}
    else:
        medians = exact_medians(train, numeric)
    rows = [(c, "numeric", float(medians[c]), None) for c in numeric if medians[c] is not None]
    rows += [(c, "categorical", None, UNKNOWN) for c in categorical]
    return rows


def category_dictionary(train: DataFrame, categorical: list[str], min_rows: int = 1) -> DataFrame:
    """(column_name, category, slot): each training category, slot by code-point rank.

    Missing values count as the category UNKNOWN.  Only categories with at least
    ``min_rows`` rows get a slot.  Rows are reduced to one per category first; those are
    numbered by a distributed sort, so no task holds the dictionary of a column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("category"))
                      for c in categorical])
    counted = train.select(F.inline(pairs)).groupBy("column_name", "category").count()
    ranked = global_positions(counted.where(F.col("count") >= min_rows).drop("count"), ["column_name", "category"])
    starts = ranked.groupBy("column_name").agg(F.min("position").alias("start"))
    return ranked.join(starts, "column_name").select(
        "column_name", "category", (F.col("position") - F.col("start")).cast("int").alias("slot"))


def filled_inputs(fills: list[tuple]) -> SQLTransformer:
    """Adds ``f__`` and ``c__`` columns: the numeric and categorical inputs without gaps."""
    selects = ["*"]
    for name, kind, value, text in fills:
        if kind == "numeric":
            selects.append(f"coalesce(nanvl(CAST(`{name}` AS DOUBLE), CAST(NULL AS DOUBLE)), "
                           f"CAST('{value!r}' AS DOUBLE)) AS `f__{name}`")
        else:
            selects.append(f"coalesce(`{name}`, '{text}') AS `c__{name}`")
    return SQLTransformer(statement=f"SELECT {', '.join(selects)} FROM __THIS__")


def feature_vectors(rows: DataFrame, fills: list[tuple], dictionary: DataFrame) -> DataFrame:
    """The rows with a sparse ``features`` vector: filled numbers, then one slot per category of each input.

    ``dictionary`` is the table of ``category_dictionary``.  It stays distributed: each categorical
    input looks up its slot by a join, and only the number of slots of each input reaches the
    driver.  A category without a slot is all zeros.
    """
    sizes = {r["column_name"]: r["slots"] for r in
             dictionary.groupBy("column_name").agg((F.max("slot") + 1).alias("slots")).collect()}
    encoded = [name for name, kind, *_ in fills if kind == "categorical" and name in sizes]
    out = filled_inputs(fills).transform(rows)
    for c in encoded:
        slots = dictionary.where(F.col("column_name") == c).select(F.col("category").alias(f"c__{c}"), F.col("slot").alias(f"i__{c}"))
        # One slot more than there are categories stands for all others; the encoder drops it.
        out = out.join(slots, f"c__{c}", "left").fillna(sizes[c], [f"i__{c}"])
    if encoded:
        last = local_frame(rows.sparkSession, [tuple(float(sizes[c]) for c in encoded)], ", ".join(f"`i__{c}` DOUBLE" for c in encoded))
        out = OneHotEncoder(inputCols=[f"i__{c}" for c in encoded], outputCols=[f"o__{c}" for c in encoded],
                            dropLast=True).fit(last).transform(out)
    inputs = [f"f__{name}" for name, kind, *_ in fills if kind == "numeric"] + [f"o__{c}" for c in encoded]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(out).select(*rows.columns, "features")


def fit_transform(train: DataFrame, approximate: bool = False, min_rows: int = 1) -> PipelineModel:
    """Fit the candidate's own transform from model inputs to a ``features`` vector.

    It gives the vectors of ``feature_vectors`` as a pipeline that can be saved with the trees.
    Its labels are part of the model, held by the driver and every task: at most one for every
    ``min_rows`` training rows.
    """
    numeric, categorical = model_columns(train)
    fills, slots = together(train.sparkSession, lambda: fill_values(train, numeric, categorical, approximate),
                            lambda: category_dictionary(train, categorical, min_rows).orderBy("column_name", "slot").collect())
    stages = [filled_inputs(fills)]
    labels: dict[str, list[str]] = {}
    for r in slots:
        labels.setdefault(r["column_name"], []).append(r["category"])
    encoded = [c for c in categorical if c in labels]
    for c in encoded:
        stages.append(StringIndexerModel.from_labels(
            labels[c], inputCol=f"c__{c}", outputCol=f"i__{c}", handleInvalid="keep"))
    if encoded:
        indexed = PipelineModel(stages=list(stages)).transform(train.limit(0))
        stages.append(OneHotEncoder(inputCols=[f"i__{c}" for c in encoded],
                                    outputCols=[f"o__{c}" for c in encoded],
                                    dropLast=True, handleInvalid="error").fit(indexed))
    stages.append(VectorAssembler(
        inputCols=[f"f__{r[0]}" for r in fills if r[1] == "numeric"] + [f"o__{c}" for c in encoded],
        outputCol="features"))
    return PipelineModel(stages=stages)


def fit_boosted(train: DataFrame, approximate: bool = False) -> PipelineModel:
    """Fit the transform and the boosted trees on rows that carry a clipped ``label``.

    A category with fewer rows than a leaf needs can never be split off, so it gets no slot.
    The last stage adds ``prediction``, computed from the filled numbers and the slots.
    """
    work_folder(train.sparkSession)
    transform = fit_transform(train, approximate, BOOSTING["minInstancesPerNode"])
    slots = {s.getOutputCol(): len(s.labels) for s in transform.stages if isinstance(s, StringIndexerModel)}
    rows = transform.transform(train)
    numeric = [c for c in rows.columns if c.startswith("f__")]
    settings = {name: value for name, value in BOOSTING.items() if name != "lossType"}
    bounds, trees = fit_trees(rows, numeric, slots, "label", **settings)
    prediction = prediction_sql(bounds, trees, numeric, slots, BOOSTING["stepSize"])
    return PipelineModel(stages=[*transform.stages, SQLTransformer(statement=f"SELECT *, {prediction} AS prediction FROM __THIS__")])


# ---------------------------------------------------------------------------------------
# Product-mean lookup model

LOOKUP_SCHEMA = "scope STRING, Product STRING, mean_rate DOUBLE, rows BIGINT"


def fit_product_means(sales: DataFrame) -> DataFrame:
    """One 'product' row per product (mean rate, rows) plus one 'global' row.

    The global mean is over fit rows, not over products; it is re-aggregated from the
    per-product sums, so the sales rows are read once and a hot product is combined
    map-side.
    """
    rate = fulfillment_rate()
    per_product = (sales.select("Product", rate.alias("rate")).where(F.col("rate").isNotNull())
                   .groupBy("Product").agg(F.sum("rate").alias("s"),
                                            F.count(F.lit(1)).alias("rows")))
    products = per_product.where(F.col("Product").isNotNull()).select(
        F.lit("product").alias("scope"), "Product", (F.col("s") / F.col("rows")).alias("mean_rate"),
        "rows")
    overall = per_product.agg(F.sum("s").alias("s"), F.sum("rows").cast("long").alias("rows"))
    overall = overall.select(F.lit("global").alias("scope"), F.lit(None).cast("string").alias("Product"),
                             F.try_divide(F.col("s"), F.col("rows")).alias("mean_rate"),
                             F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    return products.unionByName(overall)


def product_mean_predictions(lines: DataFrame, lookup: DataFrame, product_col: str = "Product",
                             round_to: int | None = 6, out: str = "predicted_fulfillment_rate"
                             ) -> DataFrame:
    """Attach the product mean of each line's exact product, else the global mean."""
    from fillsight.operators.features import join_product_table
    global_row = lookup.where(F.col("scope") == "global").select("mean_rate").first()
    global_mean = global_row["mean_rate"] if global_row else None
    per_product = lookup.where(F.col("scope") == "product").select(
        F.col("Product").alias("_pm_product"), F.col("mean_rate").alias("_pm_mean"))
    joined = join_product_table(lines, per_product, product_col, "_pm_product")
    value = F.coalesce(F.col("_pm_mean"), F.lit(global_mean).cast("double"))
    if round_to is not None:
        value = F.round(value, round_to)
    return joined.withColumn(out, value).drop("_pm_mean", "_pm_product")


def with_label(df: DataFrame) -> DataFrame:
    """Add ``label``: the clipped target."""
    return df.withColumn("label", clip01(F.col(TARGET)))

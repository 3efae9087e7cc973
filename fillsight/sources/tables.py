"""Reading the source extracts and writing job outputs.

Parquet is the native format.  Headed CSV extracts are read with every value as text and
then selected and cast **by column name** (a CSV schema would bind by position), so extra
or reordered columns are harmless and text that is not a number becomes null.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillsight.functions.columns import text_number
from fillsight.functions.frames import local_frame

SOURCE_TABLES = ("product_inventory", "purchase_orders", "sales_invoiced")
REQUEST_TABLE = "order_requests"
#: The same extracts of the month after, in the same order.
FOLLOWING_MONTH = ("next_inventory", "next_purchase_orders", "next_sales")
#: How exported CSV files write a missing value, to tell it from an empty text.
NULL_TEXT = "\\N"
#: Rows of one CSV file.  A file whose texts may hold line breaks is read by a single task.
CSV_FILE_ROWS = 500_000

# Numeric columns of each source table (the rest are text).
NUMERIC_COLUMNS = {
    "product_inventory": ["Sales_Price", "Cost", "Qty_On_Hand", "Lagos", "Ibadan"],
    "purchase_orders": ["Qty_Ordered", "Qty_Received", "Unit_Price", "Total"],
    "sales_invoiced": ["Quantity_Ordered", "Quantity_Invoiced", "Unit_Price"],
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_sources(spark: SparkSession, folder: str, following_month: bool = False) -> dict[str, DataFrame]:
    """The three extracts of a month, keyed by table name."""
    files = FOLLOWING_MONTH if following_month else SOURCE_TABLES
    return {name: read_table(spark, folder, file) for name, file in zip(SOURCE_TABLES, files)}


def files_state(spark: SparkSession, folder: str) -> str:
    """Names, lengths and times of the source files, which change when the data does."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = []
    for name in (*SOURCE_TABLES, REQUEST_TABLE, *FOLLOWING_MONTH):
        table = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        if fs.exists(table):
            state += [f"{name} {file.getPath().getName()} {file.getLen()} {file.getModificationTime()}" for file in fs.listStatus(table)]
    return "\n".join(sorted(state))


def read_csv_source(spark: SparkSession, path: str, table: str,
                    null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """A headed CSV extract: text read as is, numeric columns cast by name.

    Values listed in ``null_tokens`` (for example ``"NA"``) become null.  Columns that
    are absent stay absent, so schema checks can report them.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("inferSchema", False).option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    # A byte-order mark sticks to the first header name; remove it.
    raw = raw.toDF(*[c.lstrip("\ufeff") for c in raw.columns])
    numeric = set(NUMERIC_COLUMNS.get(table, []))
    cols = []
    for c in raw.columns:
        v = F.col(f"`{c}`")
        if null_tokens:
            v = F.when(~v.isin(*null_tokens), v)
        cols.append((text_number(v) if c in numeric else v).alias(c))
    return raw.select(*cols)


def import_extracts(spark: SparkSession, paths: dict[str, str], out: str) -> dict[str, DataFrame]:
    """Import headed CSV extracts, given by table name, as typed Parquet tables below ``out``.

    Columns are found by name and others ignored; an empty field is null.  A missing column
    stops the import before anything is written.
    """
    from fillsight.operators.quality import REQUIRED_COLUMNS, missing_columns
    extracts = {table: read_csv_source(spark, path, table, null_tokens=("",)) for table, path in paths.items()}
    problems = [f"{table} lacks {', '.join(missing)}" for table, df in extracts.items() if (missing := missing_columns(df, table))]
    if problems:
        raise ValueError(f"extracts without required columns: {'; '.join(problems)}")
    for table, df in extracts.items():
        write_table(df.select(*REQUIRED_COLUMNS[table]), table_path(out, table))
    return {table: read_table(spark, out, table) for table in extracts}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV written by ``write_csv``, every value as text, exactly as it was."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("inferSchema", False).option("nullValue", NULL_TEXT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_json_report(df: DataFrame, path: str) -> None:
    """A small report table as JSON lines (one file)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV with quotes doubled, spaces kept, empty text quoted and null as NULL_TEXT."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("nullValue", NULL_TEXT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path))


def export_predictions_text(predictions: DataFrame) -> DataFrame:
    """Text form of predictions: rate to 6 places, shortfall to 2, lower-case booleans; a missing value stays missing."""
    def places(column: str, digits: int) -> Column:
        return F.when(F.col(column).isNotNull(), F.format_string(f"%.{digits}f", column))

    return predictions.withColumns({
        "predicted_fulfillment_rate": places("predicted_fulfillment_rate", 6),
        "estimated_shortfall_value": places("estimated_shortfall_value", 2),
        "review_required": F.lower(F.col("review_required").cast("string")),
    })


def write_manifest(spark: SparkSession, path: str, content: dict) -> None:
    """A small JSON document (one line) through the cluster file system."""
    local_frame(spark, [(json.dumps(content, sort_keys=True),)], "value STRING") \
        .coalesce(1).write.mode("overwrite").text(path)


def read_manifest(spark: SparkSession, path: str) -> dict:
    """Read a manifest written by ``write_manifest``; a missing one is an error."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no manifest at {path}")
    row = spark.read.text(path).first()
    return json.loads(row["value"]) if row else {}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (local paths included)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()

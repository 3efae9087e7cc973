"""Data-quality checks over the three source extracts.

Checks are declared as data (``Check``) and compiled into **one aggregate pass per
table**.  Uniqueness is counted apart, by a two-step aggregate that reads and shuffles
nothing but the key: combined map-side, each key travels with one count.  Only the findings (a handful of rows) reach the
driver, and only when a job needs the pass/fail verdict.

A finding has the columns ``seq, table_name, check_name, column_name, severity,
violations, message``; a check reports only when its count is above zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillsight.functions.frames import local_frame
from fillsight.functions.columns import (
    clean_text, count_if, is_blank, number_of, round_cents, valid_dmy, valid_ymd,
)
from fillsight.session import together, work_folder

INVENTORY = "product_inventory"
PURCHASE_ORDERS = "purchase_orders"
SALES = "sales_invoiced"

# Table labels used in findings and messages.
TABLE_LABELS = {
    INVENTORY: "Product_Inventory",
    PURCHASE_ORDERS: "Purchase_Orders",
    SALES: "Sales_Invoiced",
}

# Columns each source table must have (names match exactly; extra columns are allowed).
REQUIRED_COLUMNS = {
    INVENTORY: ["Product_Name", "Product_Category", "Sales_Price", "Cost", "Qty_On_Hand",
                "Lagos", "Ibadan", "Vendors", "Class", "Responsible", "Date_Added"],
    PURCHASE_ORDERS: ["PO_Number", "Order_Date", "Delivery_Date", "Vendor", "Product_Name",
                      "Qty_Ordered", "Qty_Received", "Unit_Price", "Total"],
    SALES: ["SO_Number", "Pharmacy_Name", "Product", "Quantity_Ordered",
            "Quantity_Invoiced", "Unit_Price"],
}

# Columns that must be filled, per table.
NON_EMPTY_COLUMNS = {
    INVENTORY: ["Product_Name", "Vendors"],
    PURCHASE_ORDERS: ["PO_Number", "Vendor", "Product_Name"],
    SALES: ["SO_Number", "Pharmacy_Name", "Product"],
}

# Order-number columns that must be unique.
UNIQUE_COLUMNS = {PURCHASE_ORDERS: ["PO_Number"], SALES: ["SO_Number"]}

# Quantity, price and money columns that must be numbers and not negative.
NON_NEGATIVE_COLUMNS = {
    INVENTORY: ["Sales_Price", "Cost", "Qty_On_Hand", "Lagos", "Ibadan"],
    PURCHASE_ORDERS: ["Qty_Ordered", "Qty_Received", "Unit_Price", "Total"],
    SALES: ["Quantity_Ordered", "Quantity_Invoiced", "Unit_Price"],
}

# Ordered quantities that must be above zero.
POSITIVE_COLUMNS = {PURCHASE_ORDERS: ["Qty_Ordered"], SALES: ["Quantity_Ordered"]}

# Date columns and their formats ("ymd" year-month-day, "dmy" day/month/year).
DATE_COLUMNS = {
    INVENTORY: [("Date_Added", "ymd")],
    PURCHASE_ORDERS: [("Order_Date", "dmy"), ("Delivery_Date", "dmy")],
}

# Quantities that must not exceed another: (table, column, limit column).
NOT_EXCEEDING = {
    PURCHASE_ORDERS: [("Qty_Received", "Qty_Ordered")],
    SALES: [("Quantity_Invoiced", "Quantity_Ordered")],
}

# Keys used downstream and the reference table that must know them, in report order:
# (label of A, table of A, column of A, label of B, table of B, column of B).
COVERAGE_PAIRS = [
    ("sales products", SALES, "Product", "inventory products", INVENTORY, "Product_Name"),
    ("sales products", SALES, "Product", "purchase-order products", PURCHASE_ORDERS,
     "Product_Name"),
    ("purchase-order products", PURCHASE_ORDERS, "Product_Name", "inventory products",
     INVENTORY, "Product_Name"),
    ("purchase-order vendors", PURCHASE_ORDERS, "Vendor", "inventory vendors", INVENTORY,
     "Vendors"),
]

CROSS_TABLE_LABEL = "Cross_Table"
CROSS_TABLE_SCHEMA_MESSAGE = "Cross-table validation requires all source tables to have valid schemas."

FINDING_SCHEMA = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("message", T.StringType()),
])
CHECK_COLUMNS = ["table_name", "check_name", "column_name", "violations", "message"]


@dataclass(frozen=True)
class Check:
    """One counted rule; the message is prefix + N + suffix.

    ``broken`` tells whether a row by itself breaks the rule.  ``count`` is the number of such
    rows, unless the rule needs the whole table and ``table_count`` says how to count, or
    ``unique`` is set and the repeats of the column's values are counted.
    """
    check_name: str
    column_name: str
    broken: Column
    prefix: str
    suffix: str
    severity: str = "error"
    table_count: Column | None = None
    unique: bool = False

    @property
    def count(self) -> Column:
        return count_if(self.broken) if self.table_count is None else self.table_count


def date_parser(fmt: str):
    return valid_ymd if fmt == "ymd" else valid_dmy


def table_checks(df: DataFrame, table: str, kinds: set[str] | None = None) -> list[Check]:
    """The checks of one table, in report order.  ``kinds`` keeps only some check names."""
    label = TABLE_LABELS[table]
    checks: list[Check] = []
    for c in NON_EMPTY_COLUMNS.get(table, []):
        checks.append(Check("empty", c, is_blank(c), f"{label}.{c} has ",
                            " empty values."))
    for c in UNIQUE_COLUMNS.get(table, []):
        checks.append(Check("duplicate", c, F.lit(False), f"{label}.{c} has ", " duplicate values.", unique=True))
    for c in NON_NEGATIVE_COLUMNS.get(table, []):
        v = number_of(df, c)
        checks.append(Check("non_numeric", c, v.isNull(), f"{label}.{c} has ",
                            " non-numeric values."))
        checks.append(Check("negative", c, v < 0, f"{label}.{c} has ",
                            " negative values."))
    for c in POSITIVE_COLUMNS.get(table, []):
        checks.append(Check("non_positive", c, number_of(df, c) <= 0,
                            f"{label}.{c} has ", " non-positive values."))
    invalid_dates = {}
    for c, fmt in DATE_COLUMNS.get(table, []):
        invalid = date_parser(fmt)(c).isNull()
        invalid_dates[c] = count_if(invalid)
        checks.append(Check("invalid_date", c, invalid, f"{label}.{c} has ",
                            " invalid dates."))
    if table == INVENTORY:
        total = number_of(df, "Lagos") + number_of(df, "Ibadan")
        checks.append(Check("location_stock", "Qty_On_Hand",
                            total > number_of(df, "Qty_On_Hand"), f"{label} has ",
                            " rows where Lagos + Ibadan is greater than Qty_On_Hand.",
                            severity="warning"))
    if table == PURCHASE_ORDERS:
        # Skipped (counted as zero) unless every date in both columns is valid.
        late = valid_dmy("Delivery_Date") < valid_dmy("Order_Date")
        all_valid = (invalid_dates["Order_Date"] == 0) & (invalid_dates["Delivery_Date"] == 0)
        checks.append(Check("date_order", "Delivery_Date", late, f"{label} has ",
                            " rows where Delivery_Date is before Order_Date.",
                            table_count=F.when(all_valid, count_if(late)).otherwise(F.lit(0))))
    for c, limit in NOT_EXCEEDING.get(table, []):
        checks.append(Check("over_quantity", c,
                            number_of(df, c) > number_of(df, limit),
                            f"{label} has ", f" rows where {c} is greater than {limit}."))
    if table == PURCHASE_ORDERS:
        expected = round_cents(number_of(df, "Qty_Received") * number_of(df, "Unit_Price"))
        gap = F.abs(expected - round_cents(number_of(df, "Total")))
        checks.append(Check("total_mismatch", "Total", gap > 0.01, f"{label} has ",
                            " rows where Total does not equal Qty_Received * Unit_Price."))
    if kinds is not None:
        checks = [c for c in checks if c.check_name in kinds]
    return checks


def row_is_invalid(df: DataFrame, table: str) -> Column:
    """Whether a table of only this row would have an error finding; never null."""
    invalid = F.lit(False)
    for check in table_checks(df, table):
        if check.severity == "error":
            invalid = invalid | F.coalesce(check.broken, F.lit(False))
    return invalid


def repeats(df: DataFrame, column: str) -> DataFrame:
    """``violations``: how many rows repeat a value of the column; null counts as one value."""
    copies = df.groupBy(column).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("violations"))


def violation_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """``number`` (from 1, in the order of ``checks``) and ``violations`` of each check; number 0 counts the rows."""
    counts = [F.struct(F.lit(0).alias("number"), F.count(F.lit(1)).alias("violations"))]
    counts += [F.struct(F.lit(i).alias("number"), check.count.cast("long").alias("violations"))
               for i, check in enumerate(checks, 1) if not check.unique]
    out = df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    for i, check in enumerate(checks, 1):
        if check.unique:
            out = out.unionByName(repeats(df, check.column_name).select(F.lit(i).alias("number"), "violations"))
    return out


def run_checks(df: DataFrame, table: str, checks: list[Check]) -> DataFrame:
    """The findings of all checks, numbered from 1."""
    spark = df.sparkSession
    if not checks:
        return local_frame(spark, [], FINDING_SCHEMA)
    label = TABLE_LABELS.get(table, table)
    texts = F.array(*(F.struct(F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).alias("column_name"),
                               F.lit(c.severity).alias("severity"), F.lit(c.prefix).alias("prefix"), F.lit(c.suffix).alias("suffix"))
                      for c in checks))
    found = (violation_counts(df, checks).where((F.col("number") > 0) & (F.col("violations") > 0))
             .withColumn("check", F.get(texts, F.col("number") - 1)))
    return renumber(found.select(
        "number", F.lit(label).alias("table_name"), "check.check_name", "check.column_name", "check.severity", "violations",
        F.concat("check.prefix", F.col("violations").cast("string"), "check.suffix").alias("message")), "number")


def missing_columns(df: DataFrame, table: str) -> list[str]:
    """Required columns absent from ``df``, sorted by code point."""
    present = set(df.columns)
    return sorted(c for c in REQUIRED_COLUMNS[table] if c not in present)


def required_columns_finding(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Zero or one finding listing the required columns the table lacks."""
    missing = missing_columns(df, table)
    rows = []
    if missing:
        label = TABLE_LABELS[table]
        rows.append((1, label, "missing_columns", "", "error", len(missing),
                     f"{label} is missing required columns: {', '.join(missing)}."))
    return local_frame(spark, rows, FINDING_SCHEMA)


def validate_table(df: DataFrame, table: str) -> DataFrame:
    """All findings of one table in report order; a schema failure stops the rest."""
    spark = df.sparkSession
    if missing_columns(df, table):
        return required_columns_finding(spark, df, table)
    return run_checks(df, table, table_checks(df, table))


def checks_of_kind(tables: dict[str, DataFrame], kinds: set[str],
                   with_severity: bool = False) -> DataFrame:
    """Findings of some check kinds over several tables, without seq."""
    spark = next(iter(tables.values())).sparkSession
    cols = CHECK_COLUMNS + (["severity"] if with_severity else [])
    out = None
    for table, df in tables.items():
        if missing_columns(df, table):
            continue
        part = run_checks(df, table, table_checks(df, table, kinds)).select(*cols)
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = local_frame(spark, [], FINDING_SCHEMA).select(*cols)
    return out


def required_columns_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One finding per table that lacks required columns (check_required_columns)."""
    spark = next(iter(tables.values())).sparkSession
    out = local_frame(spark, [], FINDING_SCHEMA)
    for table, df in tables.items():
        out = out.unionByName(required_columns_finding(spark, df, table))
    return out.select(*CHECK_COLUMNS)


def coverage_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stripped key of a downstream table missing from its reference table.

    Columns ``pair`` (1 to 4), ``coverage`` ('<A> in <B>') and ``missing_key``.  One aggregate
    notes for each key the columns that hold it, so every table is read once and no task keeps
    the keys of several columns side by side, as joins of them would.
    """
    bits = {column: 1 << i for i, column in enumerate(dict.fromkeys(
        column for _, *a, _, b_table, b_column in COVERAGE_PAIRS for column in (tuple(a), (b_table, b_column))))}
    keys = [tables[table].select(F.inline(F.array(*(F.struct(clean_text(c).alias("key"), F.lit(bit).alias("bit"))
                                                    for (t, c), bit in bits.items() if t == table))))
            for table in dict.fromkeys(table for table, _ in bits)]
    holders = reduce(DataFrame.unionByName, keys).where(F.col("key").isNotNull()).groupBy("key").agg(F.bit_or("bit").alias("held"))
    gaps = []
    for i, (a_label, a_table, a_col, b_label, b_table, b_col) in enumerate(COVERAGE_PAIRS, 1):
        a, b = bits[a_table, a_col], bits[b_table, b_col]
        gaps.append(F.when(F.col("held").bitwiseAND(a | b) == a,
                           F.struct(F.lit(i).alias("pair"), F.lit(f"{a_label} in {b_label}").alias("coverage"))))
    return (holders.select(F.col("key").alias("missing_key"), F.explode(F.array_compact(F.array(*gaps))).alias("gap"))
            .select("gap.pair", "gap.coverage", "missing_key"))


def cross_table_findings(tables: dict[str, DataFrame], preview: int = 10) -> DataFrame:
    """Coverage findings: count and the first ``preview`` missing keys of each pair."""
    spark = next(iter(tables.values())).sparkSession
    if any(missing_columns(df, t) for t, df in tables.items()):
        return local_frame(spark, [(1, CROSS_TABLE_LABEL, "schema", "", "error", 1, CROSS_TABLE_SCHEMA_MESSAGE)],
            FINDING_SCHEMA)
    work_folder(spark)
    gaps = coverage_gaps(tables).checkpoint()
    counts = gaps.groupBy("pair", "coverage").agg(F.count(F.lit(1)).alias("violations"))
    # The preview is a bounded top-k per pair (each pair its own TakeOrderedAndProject),
    # so no task ever holds a whole key list.
    heads = None
    for i in range(len(COVERAGE_PAIRS)):
        head = gaps.where(F.col("pair") == i + 1).orderBy("missing_key").limit(preview)
        heads = head if heads is None else heads.unionByName(head)
    shown = heads.groupBy("pair").agg(
        F.array_join(F.sort_array(F.collect_list("missing_key")), ", ").alias("keys"))
    more = F.when(F.col("violations") > preview,
                  F.concat(F.lit(" and "), (F.col("violations") - preview).cast("string"),
                           F.lit(" more"))).otherwise(F.lit(""))
    findings = (counts.join(shown, "pair")
                .select(F.col("pair"), F.lit(CROSS_TABLE_LABEL).alias("table_name"),
                        F.lit("coverage").alias("check_name"),
                        F.col("coverage").alias("column_name"),
                        F.lit("error").alias("severity"), F.col("violations"),
                        F.concat(F.col("violations").cast("string"), F.lit(" "),
                                 F.regexp_replace("coverage", " in ", " are missing from "),
                                 F.lit(": "), F.col("keys"), more, F.lit(".")).alias("message")))
    return renumber(findings, "pair")


def renumber(findings: DataFrame, order_col: str) -> DataFrame:
    """Number a small findings table 1..n by ``order_col`` (in one task: it is tiny)."""
    folded = findings.agg(F.sort_array(F.collect_list(F.struct(
        F.col(order_col).alias("_k"), *[F.col(c) for c in FINDING_SCHEMA.names
                                        if c != "seq"]))).alias("items"))
    return (folded.select(F.posexplode("items").alias("pos", "f"))
            .select((F.col("pos") + 1).cast("int").alias("seq"),
                    *[F.col(f"f.{c}") for c in FINDING_SCHEMA.names if c != "seq"]))


def _table_findings(df: DataFrame, table: str) -> tuple[list[tuple], int]:
    """Findings of one table and its row count (a few values)."""
    spark = df.sparkSession
    if missing_columns(df, table):
        rows = [tuple(r) for r in required_columns_finding(spark, df, table).collect()]
        return rows, df.count()
    checks = table_checks(df, table)
    counts = {r["number"]: r["violations"] for r in violation_counts(df, checks).collect()}
    label = TABLE_LABELS[table]
    found = [(0, label, c.check_name, c.column_name, c.severity, counts[i], f"{c.prefix}{counts[i]}{c.suffix}")
             for i, c in enumerate(checks, 1) if counts[i] > 0]
    return found, counts[0]


def validate_source_tables(tables: dict[str, DataFrame]) -> tuple[DataFrame, bool, dict[str, int]]:
    """Run every table's checks, then the cross-table checks if nothing failed so far.

    The checks of each table also yield its row count.  Returns the
    findings (a few rows), whether the run passes (no finding is an error) and the row
    count of each table.
    """
    spark = next(iter(tables.values())).sparkSession
    findings: list[tuple] = []
    row_counts = {}
    names = (INVENTORY, PURCHASE_ORDERS, SALES)
    for table, (found, rows) in zip(names, together(spark, *(partial(_table_findings, tables[table], table) for table in names))):
        findings += found
        row_counts[table] = rows
    if not any(f[4] == "error" for f in findings):
        findings += [tuple(r) for r in cross_table_findings(tables)
                     .select(*FINDING_SCHEMA.names).orderBy("seq").collect()]
    findings = [(i + 1,) + tuple(f[1:]) for i, f in enumerate(findings)]
    passed = not any(f[4] == "error" for f in findings)
    return local_frame(spark, findings, FINDING_SCHEMA), passed, row_counts


# ---------------------------------------------------------------------------------------
# Row-level sales rules


def _sales_numbers(df: DataFrame) -> dict[str, Column]:
    return {c: number_of(df, c) for c in ("Quantity_Ordered", "Quantity_Invoiced", "Unit_Price")}


def quarantine_sales(sales: DataFrame) -> DataFrame:
    """Collapse exact repeats and give each remaining row its first broken rule.

    ``quarantine_reason`` is null for rows fit for features and training.  A conflicting
    order number is found with a grouped count that is joined back on the number, so a
    hot number is combined map-side instead of being collected in one task.
    """
    cols = REQUIRED_COLUMNS[SALES]
    rows = sales.select(*cols).distinct()
    conflicts = (rows.where(F.col("SO_Number").isNotNull()).groupBy("SO_Number")
                 .agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
                 .select("SO_Number", F.lit(True).alias("_conflict")))
    n = _sales_numbers(rows)
    raw = {c: F.col(c) for c in ("Quantity_Ordered", "Quantity_Invoiced", "Unit_Price")}
    non_numeric = F.lit(False)
    for c in raw:
        non_numeric = non_numeric | n[c].isNull()
    reason = (F.when(F.coalesce(F.col("_conflict"), F.lit(False)), "conflicting SO_Number")
              .when(is_blank("SO_Number"), "missing SO_Number")
              .when(is_blank("Pharmacy_Name"), "missing Pharmacy_Name")
              .when(is_blank("Product"), "missing Product")
              .when(non_numeric, "non-numeric")
              .when(n["Quantity_Ordered"] <= 0, "non-positive Quantity_Ordered")
              .when((n["Quantity_Invoiced"] < 0) | (n["Unit_Price"] < 0),
                    "negative Quantity_Invoiced or Unit_Price")
              .when(n["Quantity_Invoiced"] > n["Quantity_Ordered"], "over-invoiced"))
    return (rows.join(conflicts, "SO_Number", "left")
            .select(*cols, reason.alias("quarantine_reason")))


FIRST_INVALID_SCHEMA = "csv_row INT, SO_Number STRING, message STRING"


def first_invalid_sale(sales: DataFrame) -> DataFrame:
    """The first sales line, in file order, that breaks a row rule (fallback validation).

    File order is the order of the six sales columns (nulls first).  Because SO_Number
    leads that order, all rows of one number are contiguous: a row is a repeat exactly
    when it is not the first of its number.  So the answer comes from one grouped
    aggregate per number (its first row, its size) and one count of the rows before the
    winning number -- no global sort or row numbering is needed.
    """
    spark = sales.sparkSession
    cols = REQUIRED_COLUMNS[SALES]
    missing = missing_columns(sales, SALES)
    if missing:
        return local_frame(spark, [(None, None, f"Sales file is missing required columns: {', '.join(missing)}.")],
            FIRST_INVALID_SCHEMA)
    rest = [c for c in cols if c != "SO_Number"]
    per_number = (sales.groupBy("SO_Number")
                  .agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("first"),
                       F.count(F.lit(1)).alias("rows")))
    first = {c: F.col(f"first.{c}") for c in rest}
    num = {c: first[c].try_cast("double") for c in ("Quantity_Ordered", "Quantity_Invoiced",
                                                 "Unit_Price")}
    rule = F.lit(None).cast("string")
    for c in ("Unit_Price", "Quantity_Invoiced", "Quantity_Ordered"):
        rule = F.when(num[c].isNull(), F.lit(f"{c} must be numeric")).otherwise(rule)
    # NaN fails no comparison, so comparisons are guarded against it.
    def ok(x):
        return ~F.isnan(x)
    rule = (F.when(rule.isNotNull(), rule)
            .when(ok(num["Quantity_Ordered"]) & (num["Quantity_Ordered"] <= 0),
                  "Quantity_Ordered must be positive")
            .when((ok(num["Quantity_Invoiced"]) & (num["Quantity_Invoiced"] < 0))
                  | (ok(num["Unit_Price"]) & (num["Unit_Price"] < 0)),
                  "Quantity_Invoiced and Unit_Price must be non-negative")
            .when(ok(num["Quantity_Invoiced"]) & ok(num["Quantity_Ordered"])
                  & (num["Quantity_Invoiced"] > num["Quantity_Ordered"]),
                  "Quantity_Invoiced exceeds Quantity_Ordered"))
    candidates = (per_number
                  .withColumn("rule", rule)
                  .withColumn("offset", F.when(F.col("rule").isNotNull(), 0)
                              .when(F.col("rows") > 1, 1))
                  .where(F.col("offset").isNotNull()))
    # The earliest failing number (nulls first), and how many rows precede it.
    winner = candidates.orderBy(F.col("SO_Number").asc_nulls_first()).limit(1).collect()
    if not winner:
        if sales.limit(1).count() == 0:
            return local_frame(spark, [(None, None, "Sales file is empty.")],
                                         FIRST_INVALID_SCHEMA)
        return local_frame(spark, [], FIRST_INVALID_SCHEMA)
    w = winner[0]
    key = w["SO_Number"]
    before = 0 if key is None else sales.where(
        F.col("SO_Number").isNull() | (F.col("SO_Number") < F.lit(key))).count()
    csv_row = before + w["offset"] + 2
    if w["offset"] == 1:
        message = f"Duplicate SO_Number at CSV row {csv_row}: {'' if key is None else key}"
    else:
        message = f"{w['rule']} at CSV row {csv_row}."
    return local_frame(spark, [(csv_row, key, message)], FIRST_INVALID_SCHEMA)


# ---------------------------------------------------------------------------------------
# Incoming order-line requests


def request_reject_reason(df: DataFrame) -> Column:
    """Why a request cannot be scored, or null when it can.

    Text fields need length at least 1 (a single space passes), the quantity must be a
    number above zero and the price a number at least zero.
    """
    problems = []
    for c in ("SO_Number", "Product", "Pharmacy_Name"):
        problems.append(F.when(F.coalesce(F.length(c) < 1, F.lit(True)),
                               F.lit(f"{c} is missing")))
    qty = number_of(df, "Quantity_Ordered")
    price = number_of(df, "Unit_Price")
    problems.append(F.when(F.coalesce(qty <= 0, F.lit(True)),
                           F.lit("Quantity_Ordered must be a number above 0")))
    problems.append(F.when(F.coalesce(price < 0, F.lit(True)),
                           F.lit("Unit_Price must be a number at least 0")))
    joined = F.concat_ws("; ", *problems)
    return F.when(joined != "", joined)


def split_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``accepted`` and ``reject_reason`` added; works on streams too."""
    reason = request_reject_reason(requests)
    return requests.withColumn("reject_reason", reason) \
        .withColumn("accepted", F.col("reject_reason").isNull()) \
        .select(*requests.columns, "accepted", "reject_reason")

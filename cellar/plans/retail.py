"""Retail jobs: raw invoice lines to the published sales table and its reports.

The flow is read -> cleanse -> write a table -> register it in the catalog -> report in SQL or
DataFrame code. Every job reads ``invoice_lines`` from the folder it is given. Jobs that report
from the published table write and register a fresh copy first and then read it back by name, so
each report is exactly what a reader of the catalog table would see.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.numbers import parse_number
from cellar.functions.timestamps import invoice_time
from cellar.operators.baskets import cohort_retention, item_pairs
from cellar.operators.clean import (
    GUEST_CUSTOMER,
    check_lines,
    clean_transactions,
    fill_nulls,
    negative_rows,
    null_rows,
    positive_rows,
    rows_equal,
    sign_class,
    with_total,
)
from cellar.operators.history import match_returns, most_common_value, value_periods
from cellar.operators.report import count_rows, preview, revenue_by, sort_by, top_k
from cellar.operators.segments import customer_segments
from cellar.plans import duck
from cellar.sources.tables import describe_table, read_table, register_table, run_sql, write_table
from cellar.workspace import fresh_name, fresh_path, stored, table_path

# Business columns of a landed invoice line, in file order.
BUSINESS_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Fixed order for repeatable previews of raw lines.
PREVIEW_ORDER = [
    "ingested_at",
    "source_file",
    "InvoiceNo",
    "StockCode",
    "Quantity",
    "UnitPrice",
    "InvoiceDate",
    "CustomerID",
    "Country",
    "Description",
]


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw invoice lines table."""
    return spark.read.parquet(table_path(folder, "invoice_lines"))


def cleansed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed sales lines, not yet written anywhere."""
    return clean_transactions(invoice_lines(spark, folder))


def publish(
    spark: SparkSession,
    df: DataFrame,
    path: str | None = None,
    name: str | None = None,
    format: str = "parquet",
) -> tuple[str, str]:
    """Write ``df`` to a new path and register it as a catalog table; returns (name, path)."""
    path = path or fresh_path(spark, "online_retail")
    name = name or fresh_name("online_retail")
    write_table(df, path, format=format)
    register_table(spark, name, path, format=format)
    return name, path


def published_sales(spark: SparkSession, folder: str, table: str | None = None) -> str:
    """Catalog name of the sales table: ``table`` if given, else one cleansed and published now."""
    if table:
        return table
    name, _ = publish(spark, cleansed_lines(spark, folder))
    return name


# --- publishing --------------------------------------------------------------------------------


def cleanse_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse raw lines, write them to a new path, register the path, and read the table by name."""
    return spark.table(published_sales(spark, folder))


def create_table(spark: SparkSession, folder: str, path: str | None = None, format: str = "parquet") -> DataFrame:
    """Write the cleansed lines to a new path (refusing an existing one) and read them back."""
    path = path or fresh_path(spark, "sales_table")
    write_table(cleansed_lines(spark, folder), path, format=format)
    return read_table(spark, path, format)


def replace_table(spark: SparkSession, folder: str, path: str | None = None, format: str = "parquet") -> DataFrame:
    """Replace whatever table lies at ``path`` with the cleansed lines and read them back."""
    path = path or fresh_path(spark, "sales_table")
    write_table(cleansed_lines(spark, folder), path, format=format, mode="overwrite")
    return read_table(spark, path, format)


def read_table_by_path(spark: SparkSession, folder: str, format: str = "parquet") -> DataFrame:
    """Store the cleansed lines at a new path, then read that path as a table."""
    path = fresh_path(spark, "sales_table")
    write_table(cleansed_lines(spark, folder), path, format=format)
    return read_table(spark, path, format)


def register_existing_table(spark: SparkSession, folder: str, format: str = "parquet") -> DataFrame:
    """Store the cleansed lines at a path, register the path under a new name, read it by name."""
    path = fresh_path(spark, "sales_table")
    write_table(cleansed_lines(spark, folder), path, format=format)
    return register_table(spark, fresh_name("online_retail"), path, format)


def published_count(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Row count of the published sales table, read through the catalog."""
    return count_rows(spark.table(published_sales(spark, folder, table)))


def describe_published(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Schema of the published sales table as the catalog reports it."""
    return describe_table(spark, published_sales(spark, folder, table))


# Example of caller-written SQL: revenue per country above a minimum line total.
COUNTRY_SALES_SQL = (
    "SELECT Country, count(*) AS lines, sum(total) AS total_sum "
    "FROM IDENTIFIER(:sales) WHERE total >= :min_total GROUP BY Country"
)


def sql_cells(
    spark: SparkSession,
    folder: str,
    text: str = COUNTRY_SALES_SQL,
    args: Mapping[str, Any] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run caller-written SQL with named arguments over the published sales table.

    The table name is bound as the ``:sales`` argument.
    """
    name = published_sales(spark, folder, table)
    bound = {"min_total": 0.0, **dict(args or {}), "sales": name}
    return run_sql(spark, text, bound)


# --- reports over the published table -----------------------------------------------------------


def top_customers(spark: SparkSession, folder: str, k: int = 10, table: str | None = None) -> DataFrame:
    """Top ``k`` customers by gross revenue; guest sales compete as customer '123456'."""
    sales = spark.table(published_sales(spark, folder, table))
    return top_k(revenue_by(sales, "CustomerID"), "total_sum", k, ["CustomerID"]).select(
        "total_sum", "CustomerID"
    )


def revenue_by_country(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Gross revenue per country, sorted by country."""
    sales = spark.table(published_sales(spark, folder, table))
    return sort_by(revenue_by(sales, "Country"), ["Country"]).select("total_sum", "Country")


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Gross revenue and line count of every customer."""
    sales = cleansed_lines(spark, folder)
    return revenue_by(sales, "CustomerID", with_lines=True).select("CustomerID", "total_sum", "lines")


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Gross revenue and line count per invoice date, unreadable dates forming one group."""
    sales = cleansed_lines(spark, folder)
    return sort_by(revenue_by(sales, "Date", with_lines=True), ["Date"]).select("Date", "total_sum", "lines")


def returns_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Value and count of returned or cancelled lines per country."""
    returns = negative_rows(invoice_lines(spark, folder)).transform(with_total)
    return sort_by(
        returns.groupBy("Country").agg(
            F.sum("total").alias("returned_sum"), F.count(F.lit(1)).alias("lines")
        ),
        ["Country"],
    )


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that another file had brought before, with that file and when it landed.

    Two rows hold the same line if all business columns are equal. Hashes show which lines may occur more than
    once, and only these are compared. The earliest delivery is found by an aggregate, so many copies of one
    line collapse inside each task.
    """
    lines = invoice_lines(spark, folder)
    business = [c for c in lines.columns if c not in ("source_file", "ingested_at")]
    hashed = lines.withColumn("_hash", F.xxhash64(*business))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    lines = stored(hashed.join(repeated, "_hash", "left_semi").drop("_hash"), "repeated-lines")
    first = lines.groupBy(*business).agg(F.min(F.struct("ingested_at", "source_file")).alias("first")).alias("f")
    same = F.lit(True)
    for c in business:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}"))
    joined = lines.alias("l").join(first, same).where("l.source_file != f.first.source_file")
    return joined.select(
        "l.*",
        F.col("f.first.source_file").alias("first_source_file"),
        F.col("f.first.ingested_at").alias("first_ingested_at"),
    )


def basket_pairs(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    """Products often bought on one invoice, with support, confidence and lift."""
    return item_pairs(cleansed_lines(spark, folder), "InvoiceNo", "StockCode", min_support)


def retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by the month of their first purchase, and how many of them buy in each later month."""
    named = cleansed_lines(spark, folder).where(~F.col("CustomerID").isin(GUEST_CUSTOMER, ""))
    return cohort_retention(named, "CustomerID", "Date")


def segments(spark: SparkSession, folder: str) -> DataFrame:
    """Named customers scored by how recently, how often and for how much they bought."""
    named = cleansed_lines(spark, folder).where(~F.col("CustomerID").isin(GUEST_CUSTOMER, ""))
    return customer_segments(named, "CustomerID", "Date", "InvoiceNo", "total")


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's price over time, as periods without gaps.

    The price of a day is the one on most invoices of that day, the lowest on a tie.
    """
    price = (parse_number("UnitPrice") + 0.0).alias("price")  # turns -0.0 into 0.0
    sales = cleansed_lines(spark, folder).select("StockCode", "Date", "InvoiceNo", price)
    sales = sales.where("Date is not null and price is not null")
    days = most_common_value(sales, ["StockCode", "Date"], "price", "InvoiceNo")
    return value_periods(days, "StockCode", "Date", "price").withColumnRenamed("n_days", "selling_days")


def matched_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Units that named customers returned, with the earlier sale they came from, if there is one.

    A line delivered more than once counts once. Quantities that are no whole number up to a billion are
    taken for errors.
    """
    lines = invoice_lines(spark, folder).where("CustomerID != ''").select(*BUSINESS_COLUMNS).distinct()

    def whole(q: Column) -> Column:
        return F.when((q == F.floor(q)) & (F.abs(q) <= 1e9) & (q != 0), q.cast("long"))

    # The function of an array reads the text once for all conditions.
    units = F.transform(F.array(parse_number("Quantity")), whole)[0].alias("units")
    read = lines.select("CustomerID", "StockCode", invoice_time("InvoiceDate")["ts"].alias("at"), units)
    return match_returns(read.where("at is not null and units is not null"), ["CustomerID", "StockCode"], "at", "units")


def published_reports(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Totals, top ten customers and countries of one published sales table, read by its name."""
    name = published_sales(spark, folder, table)
    columns = {c for (c,) in describe_table(spark, name).select("col_name").collect()}
    if not {"CustomerID", "Country", "total"} <= columns:
        raise ValueError(f"{name} is not a sales table")
    sales = spark.table(name)
    sums = [F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total_sum")]

    def report(kind: str, rows: DataFrame, column: Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("report"), column.alias("name"), "lines", "total_sum")

    customers = sales.groupBy("CustomerID").agg(*sums)
    top = customers.orderBy(F.col("total_sum").desc_nulls_last(), "CustomerID").limit(10)
    return (
        report("all", sales.agg(*sums), F.lit(None).cast("string"))
        .union(report("customer", top, F.col("CustomerID")))
        .union(report("country", sales.groupBy("Country").agg(*sums), F.col("Country")))
    )


# --- row-level views of the raw lines -----------------------------------------------------------


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line with its total (NULL when quantity or price is unreadable)."""
    return with_total(invoice_lines(spark, folder))


def invoice_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line's invoice date text with its parsed timestamp and date (one parse per line)."""
    parsed = invoice_lines(spark, folder).select("InvoiceNo", "InvoiceDate", invoice_time("InvoiceDate").alias("t"))
    return parsed.select("InvoiceNo", "InvoiceDate", F.col("t.ts").alias("invoice_ts"), F.col("t.date").alias("Date"))


def quantity_census(spark: SparkSession, folder: str) -> DataFrame:
    """Four rows, one per quantity class, whose counts add up to the number of lines."""
    cls = sign_class("Quantity")
    counts = invoice_lines(spark, folder).agg(
        *[F.count_if(cls == name).alias(name) for name in ("negative", "zero", "positive", "unparseable")]
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("class"), F.col(name).alias("n"))
                    for name in ("negative", "zero", "positive", "unparseable")
                ]
            )
        ).alias("c")
    ).select("c.class", "c.n")


def split_by_validation(spark: SparkSession, folder: str, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store all lines with their checks, and those that fail in a table of their own; returns (passing, quarantined).

    The lines are scanned and checked once, and written in the order they come in. Passing lines are
    unchanged, quarantined ones carry their reasons.
    """
    checked = check_lines(invoice_lines(spark, folder))
    path = path or fresh_path(spark, "validated_lines")
    write_table(checked, f"{path}/checked")
    table = read_table(spark, f"{path}/checked")
    write_table(table.where("not readable").drop("readable"), f"{path}/quarantine")
    return table.where("readable").drop("readable", "reasons"), read_table(spark, f"{path}/quarantine")


def quarantine_lines(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Unreadable lines, with reasons, from the stored and validated table."""
    return split_by_validation(spark, folder, path)[1]


def negative_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Returns and cancellations: lines with a quantity below zero."""
    return negative_rows(invoice_lines(spark, folder))


def positive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a quantity above zero."""
    return positive_rows(invoice_lines(spark, folder))


def missing_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without a customer, before the fill."""
    return null_rows(invoice_lines(spark, folder), "CustomerID")


def negative_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines with a quantity below zero."""
    return count_rows(invoice_lines(spark, folder), parse_number("Quantity") < 0)


def customer_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every line, with a missing customer filed under the guest customer."""
    return fill_nulls(invoice_lines(spark, folder), {"CustomerID": GUEST_CUSTOMER})


def fill_value_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that carry the guest customer after the fill."""
    return rows_equal(customer_fill(spark, folder), "CustomerID", GUEST_CUSTOMER)


def raw_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines in a fixed order."""
    return preview(invoice_lines(spark, folder), n, PREVIEW_ORDER)


# --- check SQL (DuckDB, over the raw tables) -------------------------------------------------

_NUM_Q, _NUM_P = duck.num("Quantity"), duck.num("UnitPrice")

CLEANSED_SALES_SQL = duck.CLEANSED

TOP_CUSTOMERS_SQL = (
    f"SELECT sum(total) AS total_sum, CustomerID FROM ({duck.CLEANSED}) "
    "GROUP BY CustomerID ORDER BY total_sum DESC NULLS LAST, CustomerID NULLS FIRST LIMIT 10"
)
REVENUE_BY_COUNTRY_SQL = (
    f"SELECT sum(total) AS total_sum, Country FROM ({duck.CLEANSED}) "
    "GROUP BY Country ORDER BY Country NULLS FIRST"
)
REVENUE_BY_CUSTOMER_SQL = (
    f"SELECT CustomerID, sum(total) AS total_sum, count(*) AS lines FROM ({duck.CLEANSED}) GROUP BY CustomerID"
)
DAILY_REVENUE_SQL = (
    f"SELECT Date, sum(total) AS total_sum, count(*) AS lines FROM ({duck.CLEANSED}) "
    "GROUP BY Date ORDER BY Date NULLS FIRST"
)
PUBLISHED_COUNT_SQL = f"SELECT count(*) AS n FROM invoice_lines WHERE {_NUM_Q} > 0"
RETURNS_BY_COUNTRY_SQL = (
    f"SELECT Country, sum({_NUM_Q} * {_NUM_P}) AS returned_sum, count(*) AS lines "
    f"FROM invoice_lines WHERE {_NUM_Q} < 0 GROUP BY Country ORDER BY Country NULLS FIRST"
)
LINE_TOTALS_SQL = f"SELECT {duck.RAW_COLUMNS}, {_NUM_Q} * {_NUM_P} AS total FROM invoice_lines"
INVOICE_DATES_SQL = (
    f"SELECT InvoiceNo, InvoiceDate, {duck.ts('InvoiceDate')} AS invoice_ts, "
    f"{duck.date('InvoiceDate')} AS Date FROM invoice_lines"
)
QUANTITY_CENSUS_SQL = (
    "SELECT c.class, count(l.class) AS n FROM (VALUES ('negative'), ('zero'), ('positive'), ('unparseable')) "
    "AS c(class) LEFT JOIN (SELECT CASE WHEN q IS NULL THEN 'unparseable' WHEN q < 0 THEN 'negative' "
    f"WHEN q > 0 THEN 'positive' ELSE 'zero' END AS class FROM (SELECT {_NUM_Q} AS q FROM invoice_lines)) l "
    "ON c.class = l.class GROUP BY c.class"
)
QUARANTINE_LINES_SQL = (
    f"SELECT * FROM (SELECT {duck.RAW_COLUMNS}, list_filter([CASE WHEN {_NUM_Q} IS NULL THEN 'quantity' END, "
    f"CASE WHEN {_NUM_P} IS NULL THEN 'price' END, CASE WHEN {duck.ts('InvoiceDate')} IS NULL THEN 'date' END], "
    "lambda x: x IS NOT NULL) AS reasons FROM invoice_lines) WHERE len(reasons) > 0"
)
NEGATIVE_LINES_SQL = f"SELECT {duck.RAW_COLUMNS} FROM invoice_lines WHERE {_NUM_Q} < 0"
POSITIVE_LINES_SQL = f"SELECT {duck.RAW_COLUMNS} FROM invoice_lines WHERE {_NUM_Q} > 0"
MISSING_CUSTOMER_LINES_SQL = f"SELECT {duck.RAW_COLUMNS} FROM invoice_lines WHERE CustomerID IS NULL"
NEGATIVE_COUNT_SQL = f"SELECT count(*) AS n FROM invoice_lines WHERE {_NUM_Q} < 0"
CUSTOMER_FILL_SQL = f"SELECT {duck.RAW_FILLED} FROM invoice_lines"
FILL_VALUE_LINES_SQL = f"SELECT * FROM ({CUSTOMER_FILL_SQL}) WHERE CustomerID = '123456'"
PREVIEW_SQL = (
    f"SELECT {duck.RAW_COLUMNS} FROM invoice_lines ORDER BY "
    + ", ".join(f"{c} NULLS FIRST" for c in PREVIEW_ORDER)
    + " LIMIT 5"
)
DESCRIBE_PUBLISHED_SQL = (
    "SELECT * FROM (VALUES ('InvoiceNo', 'string', 1), ('StockCode', 'string', 2), "
    "('Description', 'string', 3), ('Quantity', 'string', 4), ('InvoiceDate', 'string', 5), "
    "('UnitPrice', 'string', 6), ('CustomerID', 'string', 7), ('Country', 'string', 8), "
    "('source_file', 'string', 9), ('ingested_at', 'timestamp', 10), ('total', 'double', 11), "
    "('Date', 'date', 12)) AS t(col_name, data_type, ordinal)"
)
BASKET_PAIRS_SQL = (
    f"WITH i AS (SELECT DISTINCT InvoiceNo, StockCode FROM ({duck.CLEANSED}) WHERE InvoiceNo IS NOT NULL), "
    "t AS (SELECT count(DISTINCT InvoiceNo) AS baskets FROM i), "
    "n AS (SELECT StockCode, count(*) AS n FROM i GROUP BY StockCode), "
    "p AS (SELECT a.StockCode AS item_a, b.StockCode AS item_b, count(*) AS n_both FROM i a JOIN i b "
    "ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL) "
    "SELECT item_a, item_b, n_both, a.n AS n_a, b.n AS n_b, n_both / baskets AS support, n_both / a.n AS confidence_ab, "
    "n_both / b.n AS confidence_ba, n_both * baskets / (a.n * b.n) AS lift FROM p, t, n a, n b "
    "WHERE a.StockCode = item_a AND b.StockCode = item_b AND n_both * 1000 >= baskets"
)
RETENTION_BY_COHORT_SQL = (
    f"WITH m AS (SELECT DISTINCT CustomerID, date_trunc('month', Date) AS month FROM ({duck.CLEANSED}) "
    "WHERE CustomerID NOT IN ('123456', '') AND Date IS NOT NULL), "
    "c AS (SELECT *, min(month) OVER (PARTITION BY CustomerID) AS cohort FROM m), "
    "s AS (SELECT cohort, count(DISTINCT CustomerID) AS size FROM c GROUP BY cohort) "
    "SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, "
    "count(*) AS active, size AS cohort_size, count(*) / size AS retention FROM c JOIN s USING (cohort) GROUP BY cohort, month, size"
)
SEGMENTS_SQL = (
    f"WITH s AS (SELECT * FROM ({duck.CLEANSED}) WHERE CustomerID NOT IN ('123456', '') AND Date IS NOT NULL), "
    "c AS (SELECT CustomerID, CAST((SELECT max(Date) FROM s) - max(Date) AS INTEGER) AS recency_days, "
    "count(DISTINCT InvoiceNo) AS invoices, round(coalesce(sum(total), 0), 2) AS revenue FROM s GROUP BY CustomerID) "
    "SELECT *, "
    + ", ".join(
        f"1 + 5 * (rank() OVER (ORDER BY {order}) - 1) // count(*) OVER ()" for order in ("recency_days DESC", "invoices", "revenue")
    )
    + " FROM c"
)
PRICE_HISTORY_SQL = (
    f"WITH n AS (SELECT StockCode, Date, {_NUM_P} AS price, count(DISTINCT InvoiceNo) AS n FROM ({duck.CLEANSED}) "
    f"WHERE Date IS NOT NULL AND {_NUM_P} IS NOT NULL GROUP BY ALL), "
    "d AS (SELECT StockCode, Date, price FROM n QUALIFY row_number() OVER (PARTITION BY StockCode, Date ORDER BY n DESC, price) = 1), "
    "c AS (SELECT *, coalesce(price != lag(price) OVER w, true) AS new FROM d WINDOW w AS (PARTITION BY StockCode ORDER BY Date)), "
    "p AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY StockCode ORDER BY Date) AS period FROM c), "
    "g AS (SELECT StockCode, min(Date) AS valid_from, any_value(price) AS price, count(*) AS selling_days FROM p "
    "GROUP BY StockCode, period) "
    "SELECT StockCode, valid_from, CAST(lead(valid_from) OVER (PARTITION BY StockCode ORDER BY valid_from) - 1 AS DATE) AS valid_to, "
    "price, selling_days FROM g"
)
MATCHED_RETURNS_SQL = (
    f"WITH l AS (SELECT DISTINCT {', '.join(BUSINESS_COLUMNS)} FROM invoice_lines WHERE CustomerID != ''), "
    f"q AS (SELECT CustomerID, StockCode, {duck.ts('InvoiceDate')} AS ts, {_NUM_Q} AS q FROM l), "
    "e AS (SELECT CustomerID, StockCode, ts, CAST(sum(greatest(q, 0)) AS BIGINT) AS sold, CAST(sum(greatest(-q, 0)) AS BIGINT) AS back "
    "FROM q WHERE ts IS NOT NULL AND q = floor(q) AND q != 0 AND abs(q) <= 1e9 GROUP BY ALL), "
    "t AS (SELECT *, sum(sold) OVER w AS s, sum(back) OVER w AS r FROM e WINDOW w AS (PARTITION BY CustomerID, StockCode ORDER BY ts)), "
    "u AS (SELECT *, greatest(max(r - s) OVER w, 0) AS lost FROM t WINDOW w AS (PARTITION BY CustomerID, StockCode ORDER BY ts)), "
    "m AS (SELECT *, coalesce(lag(lost) OVER w, 0) AS lost_before, r - lost AS taken, coalesce(lag(r - lost) OVER w, 0) AS taken_before "
    "FROM u WINDOW w AS (PARTITION BY CustomerID, StockCode ORDER BY ts)) "
    "SELECT b.CustomerID, b.StockCode, a.ts AS sold_at, b.ts AS returned_at, "
    "CAST(least(a.s, b.taken) - greatest(a.s - a.sold, b.taken_before) AS BIGINT) AS units FROM m a JOIN m b "
    "ON a.CustomerID = b.CustomerID AND a.StockCode IS NOT DISTINCT FROM b.StockCode "
    "AND least(a.s, b.taken) > greatest(a.s - a.sold, b.taken_before) "
    "UNION ALL SELECT CustomerID, StockCode, NULL, ts, CAST(lost - lost_before AS BIGINT) FROM m WHERE lost > lost_before"
)

"""Retail jobs against check SQL over the same raw tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellar.plans import retail
from tests.conftest import duck, rows_of, same_rows

CASES = [
    (retail.top_customers, retail.TOP_CUSTOMERS_SQL, True),
    (retail.revenue_by_country, retail.REVENUE_BY_COUNTRY_SQL, True),
    (retail.revenue_by_customer, retail.REVENUE_BY_CUSTOMER_SQL, False),
    (retail.daily_revenue, retail.DAILY_REVENUE_SQL, True),
    (retail.published_count, retail.PUBLISHED_COUNT_SQL, False),
    (retail.returns_by_country, retail.RETURNS_BY_COUNTRY_SQL, True),
    (retail.line_totals, retail.LINE_TOTALS_SQL, False),
    (retail.invoice_dates, retail.INVOICE_DATES_SQL, False),
    (retail.quantity_census, retail.QUANTITY_CENSUS_SQL, False),
    (retail.quarantine_lines, retail.QUARANTINE_LINES_SQL, False),
    (retail.negative_lines, retail.NEGATIVE_LINES_SQL, False),
    (retail.positive_lines, retail.POSITIVE_LINES_SQL, False),
    (retail.missing_customer_lines, retail.MISSING_CUSTOMER_LINES_SQL, False),
    (retail.negative_count, retail.NEGATIVE_COUNT_SQL, False),
    (retail.customer_fill, retail.CUSTOMER_FILL_SQL, False),
    (retail.fill_value_lines, retail.FILL_VALUE_LINES_SQL, False),
    (retail.raw_preview, retail.PREVIEW_SQL, True),
    (retail.describe_published, retail.DESCRIBE_PUBLISHED_SQL, True),
    (retail.cleanse_publish, retail.CLEANSED_SALES_SQL, False),
    (retail.create_table, retail.CLEANSED_SALES_SQL, False),
    (retail.read_table_by_path, retail.CLEANSED_SALES_SQL, False),
    (retail.register_existing_table, retail.CLEANSED_SALES_SQL, False),
    (retail.replace_table, retail.CLEANSED_SALES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_job_matches_check_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    same_rows(rows_of(job(spark, folder)), duck(folder, sql), ordered=ordered)


def test_census_adds_up(spark, odd):
    census = {r["class"]: r["n"] for r in retail.quantity_census(spark, odd).collect()}
    assert set(census) == {"negative", "zero", "positive", "unparseable"}
    assert sum(census.values()) == retail.invoice_lines(spark, odd).count()


def test_fill_is_idempotent_and_complete(spark, odd):
    once = retail.customer_fill(spark, odd)
    twice = once.na.fill({"CustomerID": "123456"})
    assert once.where(F.col("CustomerID").isNull()).count() == 0
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    nulls = retail.missing_customer_lines(spark, odd).count()
    filled = retail.fill_value_lines(spark, odd).count()
    already = retail.invoice_lines(spark, odd).where(F.col("CustomerID") == "123456").count()
    assert filled == nulls + already


def test_create_refuses_existing_path(spark, small, tmp_path):
    target = str(tmp_path / "sales")
    retail.create_table(spark, small, path=target)
    before = sorted(p.name for p in (tmp_path / "sales").iterdir())
    with pytest.raises(Exception):
        retail.create_table(spark, small, path=target)
    assert sorted(p.name for p in (tmp_path / "sales").iterdir()) == before


def test_replace_drops_old_content(spark, small, tmp_path):
    target = str(tmp_path / "sales")
    spark.range(3).write.parquet(target)
    once = retail.replace_table(spark, small, path=target)
    once_rows = sorted(map(str, once.collect()))
    assert "id" not in once.columns
    twice = retail.replace_table(spark, small, path=target)
    assert sorted(map(str, twice.collect())) == once_rows
    assert len(once_rows) == retail.cleansed_lines(spark, small).count()


def test_register_refuses_existing_name(spark, small, tmp_path):
    from cellar.sources.tables import register_table, write_table

    target = str(tmp_path / "t")
    write_table(spark.range(2), target)
    register_table(spark, "Twice_Registered", target)
    assert spark.table("twice_registered").count() == 2
    with pytest.raises(ValueError):
        register_table(spark, "twice_registered", target)


def test_sql_cells_binds_arguments(spark, small):
    out = retail.sql_cells(spark, small, args={"min_total": 100.0})
    assert set(out.columns) == {"Country", "lines", "total_sum"}
    assert out.agg(F.sum("lines")).first()[0] == retail.cleansed_lines(spark, small).where("total >= 100").count()


def test_table_properties_report_provider_and_location(spark, small):
    from cellar.sources.tables import table_properties

    name, path = retail.publish(spark, retail.cleansed_lines(spark, small))
    props = {r["property"]: r["value"] for r in table_properties(spark, name).collect()}
    assert props["Provider"] == "parquet" and props["Type"] == "EXTERNAL"
    assert props["Location"].rstrip("/").endswith(path.rstrip("/").split("/")[-1])

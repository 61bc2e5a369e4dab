"""Published tables: reports by name, streaming into them, and redelivered lines."""

from pyspark.sql import functions as F
from cellar.operators.merge import upsert
from cellar.plans import retail
from cellar.streaming.jobs import ingest_invoices
from cellar.workspace import fresh_path


def test_stream_appends_to_published_table(spark, small):
    lines = retail.invoice_lines(spark, small)
    early = F.xxhash64("InvoiceNo") % 2 == 0
    landing, checkpoint = fresh_path(spark, "landing"), fresh_path(spark, "stream")
    name, path = retail.publish(spark, retail.clean_transactions(lines.where(early)))
    before = spark.table(name).count()
    late = lines.where(~early)
    for half in (0, 1):
        late.where(F.pmod(F.xxhash64("StockCode"), F.lit(2)) == half).write.mode("append").parquet(landing)
        ingest_invoices(spark, landing, path, checkpoint).awaitTermination()
    spark.catalog.refreshTable(name)
    whole = retail.cleansed_lines(spark, small)
    assert 0 < before < whole.count()
    assert spark.table(name).exceptAll(whole).isEmpty() and whole.exceptAll(spark.table(name)).isEmpty()
    assert spark.read.parquet(path).count() == whole.count()


def test_reports_use_the_named_table(spark, small):
    name = retail.published_sales(spark, small)
    tables = spark.catalog.listTables()
    rows = retail.published_reports(spark, small, table=name).collect()
    assert retail.published_count(spark, small, table=name).first()[0] == rows[0]["lines"]
    assert sum(r["lines"] for r in rows if r["report"] == "country") == rows[0]["lines"]
    assert len(retail.top_customers(spark, small, table=name).collect()) == 10
    assert len(spark.catalog.listTables()) == len(tables)


def test_older_batch_leaves_newer_rows(spark):
    path, kind = fresh_path(spark, "scores"), "id long, at int, score double"
    for at, score in ((2, 0.7), (1, 0.3)):
        table = upsert(spark, spark.createDataFrame([(5, at, score)], kind), path, "id", ["at"])
    assert [(r["at"], r["score"]) for r in table.collect()] == [(2, 0.7)]


# Made-up lines: A and B land twice in other files, C twice in one file, D once.
DELIVERIES = [
    ("1", "A", None, "day1", 1),
    ("1", "A", None, "day2", 5),
    ("1", "A", None, "day3", 9),
    ("2", "B", "x", "day2", 4),
    ("2", "B", "x", "day1", 2),
    ("3", "C", "x", "day1", 3),
    ("3", "C", "x", "day1", 3),
    ("4", "D", "x", "day3", 7),
]


def test_redelivered_lines_name_their_first_file(spark, tmp_path):
    rows = spark.createDataFrame(DELIVERIES, "InvoiceNo string, StockCode string, Country string, source_file string, s int")
    rows.selectExpr("* EXCEPT (s)", "timestamp_seconds(s) AS ingested_at").write.parquet(str(tmp_path / "invoice_lines.parquet"))
    found = retail.redelivered_lines(spark, str(tmp_path)).select(
        "StockCode", "source_file", "first_source_file", F.unix_seconds("first_ingested_at")
    )
    assert sorted(map(tuple, found.collect())) == [("A", "day2", "day1", 1), ("A", "day3", "day1", 1), ("B", "day2", "day1", 2)]


def test_only_lines_that_occur_again_are_compared(spark, small, monkeypatch):
    kept, store = [], retail.stored
    monkeypatch.setattr(retail, "stored", lambda df, name: kept.append(store(df, name)) or kept[-1])
    retail.redelivered_lines(spark, small)
    lines = retail.invoice_lines(spark, small)
    copies = lines.groupBy(*retail.BUSINESS_COLUMNS).count().where("count > 1").agg(F.sum("count")).first()[0]
    assert kept[0].count() == copies < lines.count()


def test_quarantined_lines_have_a_table_of_their_own(spark, small, tmp_path):
    _, quarantined = retail.split_by_validation(spark, small, str(tmp_path / "lines"))
    table = spark.read.parquet(str(tmp_path / "lines" / "quarantine"))
    assert table.columns == quarantined.columns
    assert table.count() == quarantined.count() == retail.check_lines(retail.invoice_lines(spark, small)).where("not readable").count()


def test_every_line_passes_or_is_quarantined(spark, small):
    lines = retail.invoice_lines(spark, small)
    passing, quarantined = retail.split_by_validation(spark, small)
    assert passing.columns == lines.columns and quarantined.where("size(reasons) = 0").isEmpty()
    both = passing.unionByName(quarantined.drop("reasons"))
    assert both.exceptAll(lines).isEmpty() and lines.exceptAll(both).isEmpty()
    assert retail.check_lines(passing).where("not readable").isEmpty() and not quarantined.isEmpty()

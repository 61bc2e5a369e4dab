"""Keyed upsert and the two streaming jobs, on inputs the tests build themselves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.operators.clean import clean_transactions
from cellar.operators.merge import upsert
from cellar.streaming import jobs as streams
from cellar.streaming.jobs import ingest_invoices


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_inserts_replaces_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "scores")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    first = spark.createDataFrame([(1, t1, 0.1), (2, t1, 0.2), (2, t1, 0.2)], "id long, at timestamp, p double")
    upsert(spark, first, path, "id", order=["at"])
    second = spark.createDataFrame([(2, t2, 0.5), (3, t2, 0.3), (3, t1, 0.9)], "id long, at timestamp, p double")
    once = _set(upsert(spark, second, path, "id", order=["at"]).select("id", "at", "p"))
    twice = _set(upsert(spark, second, path, "id", order=["at"]).select("id", "at", "p"))
    assert once == twice == [(1, t1, 0.1), (2, t2, 0.5), (3, t2, 0.3)]


def test_merges_keep_the_number_of_buckets(spark, tmp_path):
    path = str(tmp_path / "scores")
    rows = spark.range(50).selectExpr("id", "0 AS p")
    upsert(spark, rows, path, "id", buckets=8)
    merged = upsert(spark, rows.selectExpr("id", "1 AS p"), path, "id", buckets=5)
    assert merged.count() == 50 and merged.where("p = 0").isEmpty()


def test_invoice_stream_survives_restarts(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/invoice_lines.parquet")
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    cut = lines.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5).alias("m")).first()["m"]
    t = F.unix_micros("ingested_at")
    lines.where(t < cut).repartition(3).write.parquet(landing)
    ingest_invoices(spark, landing, table, ckpt, files_per_batch=1).awaitTermination()
    lines.where(t >= cut).repartition(3).write.mode("append").parquet(landing)
    ingest_invoices(spark, landing, table, ckpt, files_per_batch=2).awaitTermination()
    ingest_invoices(spark, landing, table, ckpt).awaitTermination()
    got = spark.read.parquet(table)
    want = clean_transactions(lines)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("moved", [None, 0, 1, 2, 3])
def test_interrupted_batch_is_appended_once(spark, tmp_path, monkeypatch, moved):
    """Stops while a batch is written (None), then before, between and after the moves of its three files."""
    table, staging = str(tmp_path / "table"), str(tmp_path / "staged")
    spark.range(5).write.parquet(table)
    batch = spark.range(100, 160, numPartitions=3)
    move, done = streams._move, []

    def stop(*args):
        if len(done) == moved:
            raise InterruptedError
        done.append(move(*args))

    if moved is None:
        batch.limit(7).write.parquet(f"{staging}/4/unfinished")
    else:
        with monkeypatch.context() as patch:
            patch.setattr(streams, "_move", stop)
            if moved < 3:
                with pytest.raises(InterruptedError):
                    streams.append_once(batch, 4, table, staging)
            else:
                streams.append_once(batch, 4, table, staging)
    for _ in range(2):
        streams.append_once(batch, 4, table, staging)
        assert sorted(r[0] for r in spark.read.parquet(table).collect()) == [*range(5), *range(100, 160)]
    streams.append_once(spark.range(1), 5, table, staging)
    assert spark.read.parquet(table).count() == 66

"""Wine preparation, profiling and fixed-score evaluation against check SQL and edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cellar.functions.columns import normalize_names
from cellar.operators import profile
from cellar.plans import lineitem, wine
from tests.conftest import duck, rows_of, same_rows

CASES = [
    (wine.load_union, wine.LOAD_UNION_SQL, False),
    (wine.label_binarize, wine.LABEL_BINARIZE_SQL, False),
    (wine.missing_profile, wine.MISSING_PROFILE_SQL, False),
    (wine.quality_counts, wine.QUALITY_COUNTS_SQL, True),
    (wine.train_test_split, wine.TRAIN_TEST_SPLIT_SQL, False),
    (wine.box_stats, wine.BOX_STATS_SQL, False),
    (wine.fixed_score_auc, wine.FIXED_SCORE_AUC_SQL, False),
    (wine.quality_histogram, wine.HISTOGRAM_SQL, True),
    (lineitem.lineitem_box_stats, lineitem.LINEITEM_BOX_STATS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_job_matches_check_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    same_rows(rows_of(job(spark, folder)), duck(folder, sql), ordered=ordered)


def _order_stat(sorted_vals, rank):
    return sorted_vals[min(max(rank, 1), len(sorted_vals)) - 1]


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_approx_box_stats_within_rank_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {(r["feature"], r["label"]): r for r in wine.box_stats(spark, folder).collect()}
    approx = wine.box_stats_approx(spark, folder).collect()
    assert len(approx) == len(exact)
    values = {}
    labelled = wine.wine_samples(spark, folder).withColumn("label", wine.high_quality())
    for m in wine.MEASUREMENTS:
        for r in labelled.select("label", m).where(F.col(m).isNotNull() & ~F.isnan(m)).collect():
            values.setdefault((m, r["label"]), []).append(r[m])
    for r in approx:
        vals = sorted(values[(r["feature"], r["label"])])
        n = len(vals)
        assert r["n"] == exact[(r["feature"], r["label"])]["n"] == n
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            lo = _order_stat(vals, math.floor((p - 0.01) * n))
            hi = _order_stat(vals, math.ceil((p + 0.01) * n))
            assert lo <= r[name] <= hi
        iqr = r["q3"] - r["q1"]
        inside = [v for v in vals if r["q1"] - 1.5 * iqr <= v <= r["q3"] + 1.5 * iqr]
        assert r["whisker_lo"] == min(inside) and r["whisker_hi"] == max(inside)
        assert r["n_outliers"] == n - len(inside)


def test_binned_auc_close_to_exact(spark, medium):
    exact = {r["grp"]: r for r in wine.fixed_score_auc(spark, medium).collect()}
    binned = {r["grp"]: r for r in wine.binned_auc(spark, medium).collect()}
    assert set(binned) == {"all", "red", "white"}
    for g, r in binned.items():
        assert (r["positives"], r["negatives"]) == (exact[g]["positives"], exact[g]["negatives"])
        assert abs(r["auc"] - exact[g]["auc"]) <= 0.005


def test_box_stats_example(spark):
    df = spark.createDataFrame([(float(v), 0) for v in [1, 2, 3, 4, 5, 100]] + [(None, 0), (math.nan, 0)], "v double, g int")
    (r,) = profile.box_stats(df, ["v"], ["g"]).collect()
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (6, 2.25, 3.5, 4.75)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 5.0, 1)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(5,)] * 7, "q int")
    assert [tuple(r) for r in profile.histogram(df, "q").collect()] == [(0, 5.0, 5.0, 7)]


def test_missing_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (math.nan,)], "x double")
    assert [tuple(r) for r in profile.missing_profile(df).collect()] == [("x", True, 2)]


def test_split_independent_of_partitioning(spark, medium):
    a = wine.train_test_split(spark, medium)
    b = wine.train_test_split(spark, medium).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    copies = a.groupBy("sample_id").agg(F.countDistinct("split").alias("k"))
    assert copies.where("k > 1").count() == 0


def test_normalize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        normalize_names(df)
    ok = spark.createDataFrame([(1, 2)], "`free sulfur dioxide` int, pH int")
    assert normalize_names(ok).columns == ["free_sulfur_dioxide", "pH"]


def test_profiles_of_tables_without_values(spark):
    none = spark.createDataFrame([(None, 0)], "v double, g int")
    assert profile.box_stats(none, ["v"], ["g"]).isEmpty() and profile.histogram(none, "v").isEmpty()

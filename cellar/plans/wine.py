"""Wine jobs: prepare the labelled lab table, profile it, split it, and evaluate fixed scores.

The two lab sources (red and white) are tagged with their colour, stacked by column name, and
given safe column names. The 3..9 panel score becomes a 0/1 high-quality label (score of 7 or
more; a missing score counts as not high).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.columns import nan_to_null, normalize_names
from cellar.operators import evaluate, profile
from cellar.operators.clean import binarize, tag, union_all
from cellar.sources.tables import read_table, write_table
from cellar.workspace import fresh_path, table_path

# The eleven lab measurements, in the order of the lab files.
MEASUREMENTS = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
]

# Model features: the measurements, then the colour flag.
FEATURES = [*MEASUREMENTS, "is_red"]

# Scores at or above this value count as high quality.
HIGH_QUALITY = 7


def high_quality(col: str = "quality", threshold: int = HIGH_QUALITY) -> Column:
    """1 when the score is at least ``threshold``, else 0 (NULL and NaN count as missing, so 0)."""
    score = F.col(col)
    return F.coalesce((score >= F.lit(threshold)) & ~F.isnan(score), F.lit(False)).cast("int")


def label_of(df: DataFrame, col: str = "quality") -> DataFrame:
    """Replace the 3..9 score column with the 0/1 high-quality label."""
    return binarize(df, col, HIGH_QUALITY)


def wine_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Both lab tables stacked, tagged with is_red and with safe column names (raw quality kept)."""
    red = tag(spark.read.parquet(table_path(folder, "red_wine")), "is_red", 1)
    white = tag(spark.read.parquet(table_path(folder, "white_wine")), "is_red", 0)
    return normalize_names(union_all([red, white]))


def prepared(df: DataFrame) -> DataFrame:
    """Labelled rows: NaN measurements as NULL and quality replaced by the 0/1 label."""
    cols = ["sample_id", *MEASUREMENTS, "quality", "is_red"]
    return label_of(nan_to_null(df, MEASUREMENTS)).select(*cols)


def prepared_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled table used by training and profiling jobs (not stored)."""
    return prepared(wine_samples(spark, folder))


def load_union(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Prepare the labelled wine table and store it for later jobs; returns the stored table."""
    path = path or fresh_path(spark, "wine_prepared")
    write_table(prepared_samples(spark, folder), path)
    return read_table(spark, path)


def label_binarize(spark: SparkSession, folder: str) -> DataFrame:
    """Sample, colour, raw score and its 0/1 high-quality label."""
    return wine_samples(spark, folder).select(
        "sample_id", "is_red", "quality", high_quality("quality").alias("label")
    )


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (NULL or NaN) count per column of the stacked wine table."""
    cols = ["sample_id", *MEASUREMENTS, "quality", "is_red"]
    return profile.missing_profile(wine_samples(spark, folder), cols)


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Samples per colour and raw score, with the high-quality flag of the score."""
    counts = wine_samples(spark, folder).groupBy("is_red", "quality").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "is_red", "quality", "n", F.coalesce(F.col("quality") >= HIGH_QUALITY, F.lit(False)).alias("high")
    ).orderBy(F.col("is_red").asc_nulls_first(), F.col("quality").asc_nulls_first())


def quality_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the raw score, bin count by the Freedman-Diaconis rule capped at 50."""
    return profile.histogram(wine_samples(spark, folder), "quality", max_bins=50)


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return wine_samples(spark, folder).withColumn("label", high_quality("quality"))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot statistics of every measurement by high-quality label."""
    return profile.box_stats(_labelled(spark, folder), MEASUREMENTS, ["label"], exact=True)


def box_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics from quantile sketches, for tables too large for exact quantiles."""
    return profile.box_stats(_labelled(spark, folder), MEASUREMENTS, ["label"], exact=False)


def train_test_split(spark: SparkSession, folder: str, seed: int = 123) -> DataFrame:
    """Seeded 75/25 assignment of every stacked row by sample_id."""
    return evaluate.hash_split(wine_samples(spark, folder), "sample_id", 0.25, seed).select(
        "sample_id", "is_red", "split"
    )


def _colour_counts(spark: SparkSession, folder: str, score: str) -> DataFrame:
    labelled = _labelled(spark, folder).withColumn(
        "grp", F.when(F.col("is_red") == 1, F.lit("red")).otherwise(F.lit("white"))
    )
    return evaluate.score_counts(labelled, "label", score, ["grp"])


def _score_counts_all_and_colour(spark: SparkSession, folder: str, score: str) -> DataFrame:
    by_colour = _colour_counts(spark, folder, score)
    overall = by_colour.groupBy("score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return by_colour.unionByName(overall.withColumn("grp", F.lit("all")))


def _all_groups(aucs: DataFrame) -> DataFrame:
    """A row for all wines and each colour, also where none of them has a score."""
    names = aucs.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ("all", "red", "white")))).alias("grp"))
    found = names.join(aucs, "grp", "left")
    counts = (F.coalesce(c, F.lit(0)).alias(c) for c in ("positives", "negatives"))
    return found.select("grp", *counts, "auc")


def fixed_score_auc(spark: SparkSession, folder: str, score: str = "alcohol") -> DataFrame:
    """Exact ROC AUC of one measurement as a score, over all wines and per colour."""
    return _all_groups(evaluate.auc_from_counts(_score_counts_all_and_colour(spark, folder, score), ["grp"]))


def binned_auc(spark: SparkSession, folder: str, score: str = "alcohol", thresholds: int = 1000) -> DataFrame:
    """ROC AUC of one measurement from at most ``thresholds`` thresholds, overall and per colour."""
    counts = _score_counts_all_and_colour(spark, folder, score)
    found = evaluate.binned_auc(_labelled(spark, folder), "label", score, ["grp"], thresholds, counts=counts)
    return _all_groups(found)


def batch_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the measurements of new samples lie from those that models were fitted on, by colour.

    Each sample counts once. There is a row for each colour and measurement, also without values.
    """
    labelled, new = wine_samples(spark, folder), spark.read.parquet(table_path(folder, "wine_batch"))
    once = [df.select("sample_id", "is_red", *MEASUREMENTS).dropDuplicates(["sample_id", "is_red"]) for df in (labelled, new)]
    found = evaluate.distribution_distance(*once, MEASUREMENTS, ["is_red"])
    rows = spark.createDataFrame([(red, m) for red in (0, 1) for m in MEASUREMENTS], "is_red int, feature string")
    counts = (F.coalesce(f"n_{side}", F.lit(0)).alias(name) for side, name in (("left", "n_train"), ("right", "n_new")))
    return rows.join(found, ["is_red", "feature"], "left").select("is_red", "feature", *counts, "ks")


# --- check SQL (DuckDB) --------------------------------------------------------------------

_STACKED = (
    "(SELECT *, 1 AS is_red FROM red_wine UNION ALL BY NAME SELECT *, 0 AS is_red FROM white_wine)"
)
_LABEL = "CAST(COALESCE(quality >= 7, false) AS INTEGER)"

LOAD_UNION_SQL = (
    "SELECT sample_id, "
    + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASUREMENTS)
    + f", {_LABEL} AS quality, is_red FROM {_STACKED}"
)
LABEL_BINARIZE_SQL = f"SELECT sample_id, is_red, quality, {_LABEL} AS label FROM {_STACKED}"
MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in MEASUREMENTS else ''}) > 0 "
    f"AS has_missing, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in MEASUREMENTS else ''}) AS n_missing "
    f"FROM {_STACKED}"
    for c in ["sample_id", *MEASUREMENTS, "quality", "is_red"]
)
QUALITY_COUNTS_SQL = (
    f"SELECT is_red, quality, count(*) AS n, COALESCE(quality >= 7, false) AS high FROM {_STACKED} "
    "GROUP BY is_red, quality ORDER BY is_red NULLS FIRST, quality NULLS FIRST"
)
TRAIN_TEST_SPLIT_SQL = (
    "SELECT sample_id, is_red, CASE WHEN ('0x' || substr(md5('123:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT "
    f"% 10000 < 2500 THEN 'test' ELSE 'train' END AS split FROM {_STACKED}"
)
_BOX_LONG = (
    f"SELECT {_LABEL} AS label, f.feature, f.value FROM {_STACKED}, LATERAL (VALUES "
    + ", ".join(f"('{m}', {m})" for m in MEASUREMENTS)
    + ") AS f(feature, value) WHERE f.value IS NOT NULL AND NOT isnan(f.value)"
)
BOX_STATS_SQL = (
    f"WITH l AS ({_BOX_LONG}), s AS (SELECT feature, label, count(*) AS n, "
    "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 "
    "FROM l GROUP BY feature, label) "
    "SELECT s.feature, s.label, s.n, s.q1, s.median, s.q3, "
    "min(l.value) FILTER (WHERE l.value >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_lo, "
    "max(l.value) FILTER (WHERE l.value <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_hi, "
    "count(*) FILTER (WHERE l.value < s.q1 - 1.5 * (s.q3 - s.q1) OR l.value > s.q3 + 1.5 * (s.q3 - s.q1)) AS n_outliers "
    "FROM s JOIN l USING (feature, label) GROUP BY s.feature, s.label, s.n, s.q1, s.median, s.q3"
)
FIXED_SCORE_AUC_SQL = (
    f"WITH d AS (SELECT CASE WHEN is_red = 1 THEN 'red' ELSE 'white' END AS grp, {_LABEL} AS y, alcohol AS s "
    f"FROM {_STACKED} WHERE alcohol IS NOT NULL AND NOT isnan(alcohol)), "
    "a AS (SELECT grp, y, s FROM d UNION ALL SELECT 'all', y, s FROM d), "
    "c AS (SELECT grp, s, sum(y) AS pos, sum(1 - y) AS neg FROM a GROUP BY grp, s), "
    "r AS (SELECT grp, pos, neg, COALESCE(sum(neg) OVER (PARTITION BY grp ORDER BY s "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c) "
    "SELECT grp, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives, "
    "CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc "
    "FROM r GROUP BY grp"
)
HISTOGRAM_SQL = (
    f"WITH v AS (SELECT quality AS x FROM {_STACKED} WHERE quality IS NOT NULL), "
    "s AS (SELECT count(*) AS n, min(x) AS m, max(x) AS mx, "
    "2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / pow(count(*), 1.0 / 3) AS h FROM v), "
    "k AS (SELECT n, m, mx, CAST(CASE WHEN mx = m THEN 1 WHEN h = 0 THEN least(50, floor(sqrt(n))) "
    "ELSE least(50, ceil((mx - m) / h)) END AS INTEGER) AS k FROM s), "
    "b AS (SELECT CAST(i AS INTEGER) AS bin, m + CAST(i AS DOUBLE) * (mx - m) / k AS lo, "
    "m + CAST(i + 1 AS DOUBLE) * (mx - m) / k AS hi FROM k, range(0, k) AS t(i)), "
    "c AS (SELECT CASE WHEN mx = m THEN 0 ELSE least(k - 1, CAST(floor((x - m) * k / (mx - m)) AS INTEGER)) END AS bin, "
    "count(*) AS n FROM v, k GROUP BY 1) "
    "SELECT b.bin, b.lo, b.hi, COALESCE(c.n, 0) AS n FROM b LEFT JOIN c USING (bin) ORDER BY b.bin"
)
# NaN is left out by its text, as DuckDB takes it for impossible where a file's statistics do not show it.
BATCH_DRIFT_SQL = " UNION ALL ".join(
    f"SELECT r.is_red, '{m}' AS feature, count(t) AS n_train, count(b) AS n_new, "
    "CASE WHEN count(t) > 0 AND count(b) > 0 THEN max(ks) END AS ks FROM (VALUES (0), (1)) r(is_red) LEFT JOIN ("
    "SELECT is_red, CASE WHEN side = 0 THEN v END AS t, CASE WHEN side = 1 THEN v END AS b, "
    "abs(sum(1 - side) OVER upto / sum(1 - side) OVER whole - sum(side) OVER upto / sum(side) OVER whole) AS ks "
    f"FROM (SELECT DISTINCT is_red, sample_id, 0 AS side, CAST(nullif(CAST({m} AS VARCHAR), 'nan') AS DOUBLE) AS v FROM {_STACKED} "
    f"UNION ALL SELECT DISTINCT is_red, sample_id, 1, CAST(nullif(CAST({m} AS VARCHAR), 'nan') AS DOUBLE) FROM wine_batch) "
    "WHERE v IS NOT NULL "
    "WINDOW upto AS (PARTITION BY is_red ORDER BY v), whole AS (PARTITION BY is_red)"
    ") d ON r.is_red = d.is_red GROUP BY r.is_red"
    for m in MEASUREMENTS
)

"""Exploratory statistics: the tables behind the distribution charts.

Histograms are one partial aggregate on the bin number after the range is
known; percentiles and medians use the exact selection of
`functions.quantiles`; per-vendor and per-agency counts combine map-side, so
a vendor or agency with a third of the awards is not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.binning import equal_width_histogram
from ..functions.quantiles import exact_percentiles
from ..functions.ranking import small_rank
from ..session import materialize
from .clean import CLEAN_AWARDS_SQL
from .enrich import CATEGORY_ZSCORES_SQL
from .features import YEAREND_END, YEAREND_START

PROFILE_PROBS = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
PROFILE_NAMES = ["p25", "p50", "p75", "p90", "p95", "p99"]
AMOUNT = "total_dollars_obligated"


def _scalar(df: DataFrame, expr):
    return df.select(expr).first()[0]


def amount_profile(clean: DataFrame) -> DataFrame:
    """n, mean, sample std, min, p25..p99 (exact, interpolated) and max of the amounts."""
    clean = materialize(clean.select(AMOUNT))
    amount = F.col(AMOUNT).cast("double")
    pct = exact_percentiles(clean, AMOUNT, PROFILE_PROBS, names=PROFILE_NAMES)
    moments = clean.agg(F.avg(amount).alias("mean"), F.stddev_samp(amount).alias("std"),
                        F.min(amount).alias("min"), F.max(amount).alias("max")).first()
    return pct.select(
        F.col("n").cast("long"),
        F.lit(moments["mean"]).cast("double").alias("mean"),
        F.lit(moments["std"]).cast("double").alias("std"),
        F.lit(moments["min"]).cast("double").alias("min"),
        *PROFILE_NAMES,
        F.lit(moments["max"]).cast("double").alias("max"),
    )


def _median(df: DataFrame, col: str) -> float | None:
    row = exact_percentiles(df, col, [0.5], names=["m"]).first()
    return None if row is None else row["m"]


def amount_histogram(clean: DataFrame, bins: int = 60) -> DataFrame:
    """log1p of amounts clipped at the exact p99, in `bins` equal-width bins."""
    spark = clean.sparkSession
    clean = materialize(clean.select(AMOUNT))
    p99 = exact_percentiles(clean, AMOUNT, [0.99], names=["p99"]).first()["p99"]
    clipped = materialize(clean.select(F.least(F.col(AMOUNT).cast("double"), F.lit(p99)).alias("c")))
    mean = _scalar(clipped, F.avg("c"))
    median = _median(clipped, "c")
    hist = equal_width_histogram(spark, clipped.select(F.log1p("c").alias("x")), "x", bins)
    return hist.select(
        "bin", "lower", "upper", "count",
        F.lit(mean).cast("double").alias("clipped_mean"),
        F.lit(median).cast("double").alias("clipped_median"),
    ).orderBy("bin")


def zscore_histogram(zscored: DataFrame, bins: int = 80, low: float = -5.0, high: float = 15.0) -> DataFrame:
    z = F.col("zscore_within_category").cast("double")
    clipped = zscored.where(z.isNotNull()).select(F.least(F.greatest(z, F.lit(low)), F.lit(high)).alias("x"))
    return equal_width_histogram(zscored.sparkSession, clipped, "x", bins).orderBy("bin")


BANDS = [
    ("normal", lambda z: z.between(-3, 3)),
    ("mild", lambda z: z.between(3, 5)),
    ("moderate", lambda z: z.between(5, 10)),
    ("extreme", lambda z: z > 10),
]


def zscore_bands(zscored: DataFrame, z_col: str = "zscore_within_category") -> DataFrame:
    """Counts and shares of non-NULL z in overlapping bands (bounds inclusive as written)."""
    z = F.col(z_col)
    nn = zscored.where(z.isNotNull())
    row = nn.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(test(z)).alias(name) for name, test in BANDS])
    bands = F.array(*[F.struct(F.lit(name).alias("band"), F.col(name).alias("count")) for name, _ in BANDS])
    return row.select("n", F.explode(bands).alias("b")).select(
        F.col("b.band").alias("band"),
        F.col("b.count").cast("long").alias("count"),
        F.when(F.col("n") > 0, F.round(F.lit(100.0) * F.col("b.count") / F.col("n"), 1)).cast("double").alias("pct"),
    )


def top_vendors(clean: DataFrame, top: int = 20) -> DataFrame:
    counts = clean.groupBy("recipient_name").agg(F.count(F.lit(1)).alias("record_count"))
    best = counts.orderBy(F.desc("record_count"), F.asc("recipient_name")).limit(top)
    return small_rank(best, F.desc("record_count"), F.asc("recipient_name")).select(
        "rank", "recipient_name", "record_count"
    ).orderBy("rank")


def vendor_frequency_distribution(clean: DataFrame, bins: int = 50, clip: int = 100) -> DataFrame:
    per = materialize(clean.groupBy("recipient_name").agg(F.count(F.lit(1)).alias("c")))
    stats = per.agg(F.avg("c"), F.max("c"), F.count(F.lit(1))).first()
    median = _median(per, "c")
    clipped = per.select(F.least(F.col("c"), F.lit(clip)).cast("double").alias("x"))
    hist = equal_width_histogram(clean.sparkSession, clipped, "x", bins, count_name="vendors")
    return hist.select(
        "bin", "lower", "upper", "vendors",
        F.lit(stats[0]).cast("double").alias("mean_per_vendor"),
        F.lit(median).cast("double").alias("median_per_vendor"),
        F.lit(stats[1]).cast("long").alias("max_per_vendor"),
        F.lit(stats[2]).cast("long").alias("vendor_count"),
    ).orderBy("bin")


def _yearend(doy):
    return doy.between(YEAREND_START, YEAREND_END)


def awards_by_day(clean: DataFrame) -> DataFrame:
    doy = F.col("award_day_of_year")
    dated = materialize(clean.where(doy.isNotNull()).select("award_day_of_year"))
    total, yearend = dated.agg(F.count(F.lit(1)), F.count_if(_yearend(doy))).first()
    pct = F.round(F.lit(100.0) * F.lit(yearend) / F.lit(total), 1) if total else F.lit(None)
    return (
        dated.groupBy("award_day_of_year").agg(F.count(F.lit(1)).alias("count"))
        .select(
            "award_day_of_year",
            "count",
            F.lit(yearend).cast("long").alias("yearend_count"),
            pct.cast("double").alias("yearend_pct"),
        )
        .orderBy("award_day_of_year")
    )


def awards_by_month(clean: DataFrame) -> DataFrame:
    counts = clean.where(F.col("award_month").isNotNull()).groupBy("award_month").agg(
        F.count(F.lit(1)).alias("n")
    )
    months = clean.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("award_month"))
    return months.join(counts, "award_month", "left").select(
        "award_month", F.coalesce("n", F.lit(0)).cast("long").alias("count")
    ).orderBy("award_month")


def agency_spend(clean: DataFrame, top: int = 15) -> DataFrame:
    """Top agencies by award count (ties by name), with exact spend; plus the agency count."""
    named = clean.where(F.col("awarding_agency").isNotNull())
    per = named.groupBy("awarding_agency").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum(AMOUNT).cast("decimal(38,2)").alias("total_spend")
    )
    distinct = per.select(F.count(F.lit(1))).scalar()
    best = per.orderBy(F.desc("record_count"), F.asc("awarding_agency")).limit(top)
    return small_rank(best, F.desc("record_count"), F.asc("awarding_agency")).select(
        "rank", "awarding_agency", "record_count", "total_spend", distinct.cast("long").alias("distinct_agencies")
    ).orderBy("rank")


def synthetic_comparison(frame: DataFrame, real_bins: int = 60, synthetic_bins: int = 20,
                         real_clip: float = 0.999) -> DataFrame:
    """Densities of log1p(amount) for real rows (clipped at p99.9) and injected rows, and injected counts.

    Rows with population 'real' or 'synthetic' are histogram bins with
    density = count / (rows x bin width); rows with population 'type' give
    the injected row count per synthetic_anomaly_type in `count`.
    """
    spark = frame.sparkSession
    frame = materialize(frame.select(AMOUNT, "is_synthetic_anomaly", "synthetic_anomaly_type"))
    real = frame.where(~F.col("is_synthetic_anomaly"))
    syn = frame.where(F.col("is_synthetic_anomaly"))
    clip = exact_percentiles(real, AMOUNT, [real_clip], names=["c"]).first()
    clip = clip["c"] if clip else None
    parts = []
    for name, rows, bins, x in [
        ("real", real, real_bins, F.log1p(F.least(F.col(AMOUNT).cast("double"), F.lit(clip)))),
        ("synthetic", syn, synthetic_bins, F.log1p(F.col(AMOUNT).cast("double"))),
    ]:
        vals = rows.select(x.alias("x"))
        n = vals.count()
        if n == 0:
            continue
        h = equal_width_histogram(spark, vals, "x", bins)
        width = F.col("upper") - F.col("lower")
        parts.append(h.select(
            F.lit(name).alias("population"), "bin", "lower", "upper", "count",
            F.when(width > 0, F.col("count") / (F.lit(n) * width)).alias("density"),
        ))
    types = syn.groupBy("synthetic_anomaly_type").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("type").alias("population"),
        F.lit(None).cast("int").alias("bin"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        "count",
        F.lit(None).cast("double").alias("density"),
        "synthetic_anomaly_type",
    )
    out = types
    for p in parts:
        out = p.withColumn("synthetic_anomaly_type", F.lit(None).cast("string")).unionByName(out)
    return out


def eda_summary(zscored: DataFrame) -> DataFrame:
    """One row: records, vendors, z > 3 (one-sided), busiest agency, year-end share."""
    z = F.col("zscore_within_category")
    doy = F.col("award_day_of_year")
    top = (
        zscored.where(F.col("awarding_agency").isNotNull())
        .groupBy("awarding_agency").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("awarding_agency")).limit(1)
        .select("awarding_agency")
    )
    row = zscored.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("recipient_name").alias("vendors"),
        F.count_if(z > 3).alias("z_above_3"),
        F.count_if(_yearend(doy)).alias("yearend_count"),
        F.count_if(doy.isNotNull()).alias("dated"),
    )
    return row.select(
        "records",
        "vendors",
        "z_above_3",
        F.when(F.col("records") > 0, F.round(F.lit(100.0) * F.col("z_above_3") / F.col("records"), 1))
        .cast("double").alias("z_above_3_pct"),
        top.scalar().alias("top_agency"),
        "yearend_count",
        F.when(F.col("dated") > 0, F.round(F.lit(100.0) * F.col("yearend_count") / F.col("dated"), 1))
        .cast("double").alias("yearend_pct"),
    )


# Expected-result SQL (DuckDB) for the exploratory tables.
_C = f"({CLEAN_AWARDS_SQL})"

AMOUNT_PROFILE_SQL = f"""
SELECT count(*) AS n, avg(CAST(total_dollars_obligated AS DOUBLE)) AS mean,
       stddev_samp(CAST(total_dollars_obligated AS DOUBLE)) AS std,
       min(CAST(total_dollars_obligated AS DOUBLE)) AS min,
       quantile_cont(CAST(total_dollars_obligated AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(total_dollars_obligated AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(total_dollars_obligated AS DOUBLE), 0.75) AS p75,
       quantile_cont(CAST(total_dollars_obligated AS DOUBLE), 0.9) AS p90,
       quantile_cont(CAST(total_dollars_obligated AS DOUBLE), 0.95) AS p95,
       quantile_cont(CAST(total_dollars_obligated AS DOUBLE), 0.99) AS p99,
       max(CAST(total_dollars_obligated AS DOUBLE)) AS max
FROM {_C}
"""

_BANDS_FROM = f"(SELECT zscore_within_category AS z FROM ({CATEGORY_ZSCORES_SQL}) WHERE zscore_within_category IS NOT NULL)"

ZSCORE_BANDS_SQL = f"""
WITH z AS {_BANDS_FROM}, n AS (SELECT count(*) AS n FROM z)
SELECT band, count, CASE WHEN n > 0 THEN round(100.0 * count / n, 1) END AS pct FROM (
  SELECT 'normal' AS band, (SELECT count(*) FROM z WHERE z BETWEEN -3 AND 3) AS count
  UNION ALL SELECT 'mild', (SELECT count(*) FROM z WHERE z BETWEEN 3 AND 5)
  UNION ALL SELECT 'moderate', (SELECT count(*) FROM z WHERE z BETWEEN 5 AND 10)
  UNION ALL SELECT 'extreme', (SELECT count(*) FROM z WHERE z > 10)
), n
"""

TOP_VENDORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, recipient_name) AS INTEGER) AS rank, recipient_name,
       count(*) AS record_count
FROM {_C} GROUP BY recipient_name ORDER BY rank LIMIT 20
"""

AWARDS_BY_DAY_SQL = f"""
WITH d AS (SELECT award_day_of_year FROM {_C} WHERE award_day_of_year IS NOT NULL),
y AS (SELECT count(*) FILTER (WHERE award_day_of_year BETWEEN 243 AND 273) AS yc, count(*) AS n FROM d)
SELECT award_day_of_year, count(*) AS count, any_value(yc) AS yearend_count,
       round(100.0 * any_value(yc) / any_value(n), 1) AS yearend_pct
FROM d, y GROUP BY award_day_of_year
"""

AWARDS_BY_MONTH_SQL = f"""
SELECT CAST(m.award_month AS INTEGER) AS award_month, count(c.award_month) AS count
FROM range(1, 13) m(award_month) LEFT JOIN {_C} c ON c.award_month = m.award_month
GROUP BY m.award_month
"""

AGENCY_SPEND_SQL = f"""
WITH g AS (SELECT awarding_agency, count(*) AS record_count,
                  CAST(sum(total_dollars_obligated) AS DECIMAL(38,2)) AS total_spend
           FROM {_C} WHERE awarding_agency IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY record_count DESC, awarding_agency) AS INTEGER) AS rank, awarding_agency,
       record_count, total_spend, (SELECT count(*) FROM g) AS distinct_agencies
FROM g ORDER BY rank LIMIT 15
"""

EDA_SUMMARY_SQL = f"""
WITH z AS ({CATEGORY_ZSCORES_SQL}), c AS {_C}
SELECT count(*) AS records, count(DISTINCT c.recipient_name) AS vendors,
       count(*) FILTER (WHERE z.zscore_within_category > 3) AS z_above_3,
       round(100.0 * count(*) FILTER (WHERE z.zscore_within_category > 3) / count(*), 1) AS z_above_3_pct,
       (SELECT awarding_agency FROM c WHERE awarding_agency IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, awarding_agency LIMIT 1) AS top_agency,
       count(*) FILTER (WHERE c.award_day_of_year BETWEEN 243 AND 273) AS yearend_count,
       round(100.0 * count(*) FILTER (WHERE c.award_day_of_year BETWEEN 243 AND 273)
             / count(c.award_day_of_year), 1) AS yearend_pct
FROM c JOIN z USING (contract_award_unique_key)
"""


def histogram_sql(values_sql: str, bins: int, count_name: str = "count") -> str:
    """Expected-result SQL for `equal_width_histogram` over the column `x` of `values_sql`."""
    return f"""
WITH v AS ({values_sql}), r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((x - lo) / ((hi - lo) / {bins})) AS INTEGER), {bins - 1})
             END AS bin FROM v, r)
SELECT CAST(i.bin AS INTEGER) AS bin, lo + i.bin * ((hi - lo) / {bins}) AS lower,
       CASE WHEN i.bin = {bins - 1} THEN hi ELSE lo + (i.bin + 1) * ((hi - lo) / {bins}) END AS upper,
       (SELECT count(*) FROM b WHERE b.bin = i.bin) AS {count_name}
FROM range({bins}) i(bin), r
"""


ZSCORE_HISTOGRAM_SQL = histogram_sql(
    f"SELECT least(greatest(CAST(z AS DOUBLE), -5.0), 15.0) AS x FROM {_BANDS_FROM}", 80)

AMOUNT_HISTOGRAM_SQL = f"""
WITH p AS (SELECT quantile_cont(CAST(total_dollars_obligated AS DOUBLE), 0.99) AS p99 FROM {_C}),
cl AS (SELECT least(CAST(total_dollars_obligated AS DOUBLE), p99) AS c FROM {_C}, p),
h AS ({histogram_sql("SELECT ln(1 + least(CAST(total_dollars_obligated AS DOUBLE), p99)) AS x FROM " + _C + " , (SELECT quantile_cont(CAST(total_dollars_obligated AS DOUBLE), 0.99) AS p99 FROM " + _C + ")", 60)})
SELECT h.*, (SELECT avg(c) FROM cl) AS clipped_mean, (SELECT median(c) FROM cl) AS clipped_median FROM h
"""

VENDOR_FREQUENCY_DISTRIBUTION_SQL = f"""
WITH per AS (SELECT recipient_name, count(*) AS c FROM {_C} GROUP BY 1),
h AS ({histogram_sql("SELECT CAST(least(c, 100) AS DOUBLE) AS x FROM (SELECT count(*) AS c FROM " + _C + " GROUP BY recipient_name)", 50, "vendors")})
SELECT h.*, (SELECT avg(c) FROM per) AS mean_per_vendor, (SELECT median(c) FROM per) AS median_per_vendor,
       (SELECT max(c) FROM per) AS max_per_vendor, (SELECT count(*) FROM per) AS vendor_count
FROM h
"""

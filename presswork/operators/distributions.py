"""Score distributions: equal-width histograms, Gaussian density, bands and quantiles.

Histogram edges follow one rule everywhere: with ``lo`` and ``hi`` the
data's own minimum and maximum (widened by 0.5 on each side when equal),
edge ``i`` is ``lo + i * ((hi - lo) / bins)`` in double arithmetic and the
last edge is ``hi`` itself.  Bin ``i`` holds ``e_i <= v < e_(i+1)``; the last
bin also holds ``hi``.  A value's bin is first estimated by division and
then corrected against the computed edges, so rounding in the division
never moves a value across an edge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.session import stored

BINS = 20
DENSITY_POINTS = 200
HIGH_BAND = 0.7
LOW_BAND = 0.4
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _edge(lo: Column, width: Column, hi: Column, i: Column, bins: int) -> Column:
    return F.when(i >= F.lit(bins), hi).otherwise(lo + i.cast("double") * width)


def _bin_of(v: Column, lo: Column, hi: Column, width: Column, bins: int) -> Column:
    guess = F.least(F.greatest(F.floor((v - lo) / width).cast("int"), F.lit(0)), F.lit(bins - 1))
    lower = _edge(lo, width, hi, guess, bins)
    upper = _edge(lo, width, hi, guess + 1, bins)
    return (
        F.when((v < lower) & (guess > 0), guess - 1)
        .when((v >= upper) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )


def _widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return (F.when(same, lo - F.lit(0.5)).otherwise(lo), F.when(same, hi + F.lit(0.5)).otherwise(hi))


def grouped_histogram(values: DataFrame, value_col: str, group_cols: list[str], bins: int = BINS) -> DataFrame:
    """``groups, bin, lower, upper, count`` with every bin of every group present.

    Per-group ranges come from one aggregate, stored with one row per group.  They are
    joined back to the values to find their bins, and empty bins come from exploding
    ``sequence(0, bins - 1)`` on them; so the values are read twice.
    """
    if not group_cols:
        raise ValueError("grouped_histogram needs at least one group column")
    v = values.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).alias("_v"))
    raw = v.groupBy(*group_cols).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    lo, hi = _widened(F.col("_lo"), F.col("_hi"))
    ranges = raw.select(*group_cols, lo.alias("lo"), hi.alias("hi")).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )
    ranges = stored(ranges, "ranges")
    counts = v.join(ranges, group_cols).select(
        *group_cols, _bin_of(F.col("_v"), F.col("lo"), F.col("hi"), F.col("width"), bins).alias("bin")
    ).groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*group_cols, "lo", "hi", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    i = F.col("bin")
    return grid.join(counts, [*group_cols, "bin"], "left").select(
        *group_cols,
        i.cast("int").alias("bin"),
        _edge(F.col("lo"), F.col("width"), F.col("hi"), i, bins).alias("lower"),
        _edge(F.col("lo"), F.col("width"), F.col("hi"), i + 1, bins).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def histogram(values: DataFrame, value_col: str, bins: int = BINS) -> DataFrame:
    """``bin, lower, upper, count`` over all values; no rows when there are none.

    The global range is one aggregate row read on the driver, then used as
    literals, so the values are binned without any join.
    """
    stats = values.agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi")).first()
    spark = values.sparkSession
    if stats["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo_v, hi_v = float(stats["lo"]), float(stats["hi"])
    if lo_v == hi_v:
        lo_v, hi_v = lo_v - 0.5, hi_v + 0.5
    width_v = (hi_v - lo_v) / bins
    lo, hi, width = F.lit(lo_v), F.lit(hi_v), F.lit(width_v)
    counts = (
        values.where(F.col(value_col).isNotNull())
        .select(_bin_of(F.col(value_col), lo, hi, width, bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    i = F.col("bin")
    # ``counts`` has at most ``bins`` rows.
    return grid.join(F.broadcast(counts), "bin", "left").select(
        i.alias("bin"),
        _edge(lo, width, hi, i, bins).alias("lower"),
        _edge(lo, width, hi, i + 1, bins).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density(values: DataFrame, value_col: str, points: int = DENSITY_POINTS, bins: int = BINS) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points, also scaled to histogram counts.

    Bandwidth is the sample standard deviation times ``n^(-1/5)``.  One aggregate holds
    the kernel sums of all grid points, so each task passes on a single row and values
    are neither shuffled nor multiplied.
    """
    v = values.where(F.col(value_col).isNotNull()).select(F.col(value_col).alias("_v"))
    stats = v.agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.stddev_samp("_v").alias("sd")
    ).first()
    spark = values.sparkSession
    empty = spark.createDataFrame([], "point int, x double, density double, scaled double")
    n = int(stats["n"])
    if n < 2 or stats["sd"] is None or stats["sd"] == 0 or math.isnan(stats["sd"]):
        return empty
    lo_v, hi_v = float(stats["lo"]), float(stats["hi"])
    h = float(stats["sd"]) * n ** (-1.0 / 5.0)
    step = (hi_v - lo_v) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    scale = n * (hi_v - lo_v) / bins

    # As SQL text, hundreds of expressions are planned much faster than as columns.
    kernels = [f"sum(exp(-0.5D * pow(({lo_v + j * step!r}D - _v) / {h!r}D, 2)))" for j in range(points)]
    sums = v.selectExpr(f"array({', '.join(kernels)}) AS sums")
    return sums.select(F.posexplode("sums").alias("point", "k")).select(
        "point",
        (F.lit(lo_v) + F.col("point") * F.lit(step)).alias("x"),
        (F.col("k") * F.lit(norm)).alias("density"),
        (F.col("k") * F.lit(norm * scale)).alias("scaled"),
    )


def score_bands(values: DataFrame, value_col: str, high: float = HIGH_BAND, low: float = LOW_BAND) -> DataFrame:
    """``band, n`` for 'high' (> high), 'low' (< low) and 'middle'; all three rows always present."""
    v = F.col(value_col)
    counts = values.agg(
        F.count_if(v > F.lit(high)).alias("high"),
        F.count_if(v < F.lit(low)).alias("low"),
        F.count_if((v <= F.lit(high)) & (v >= F.lit(low))).alias("middle"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("high").alias("band"), F.col("high").alias("n")),
                F.struct(F.lit("low").alias("band"), F.col("low").alias("n")),
                F.struct(F.lit("middle").alias("band"), F.col("middle").alias("n")),
            )
        ).alias("b")
    ).select("b.band", F.col("b.n").cast("bigint").alias("n"))


def approx_quantiles(
    values: DataFrame, value_col: str, group_cols: list[str], qs=QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """``groups, q, value`` from ``percentile_approx`` (mergeable sketches per map task)."""
    v = values.where(F.col(value_col).isNotNull())
    agg = v.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, list(qs), accuracy).alias("_vals")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_vals").alias("value"))
    return agg.select(*group_cols, F.inline(pairs))


# Reference SQL (DuckDB) for the distribution queries.  Bins are counted by
# comparing each value with the computed edges, exactly as the edge rule
# states, rather than by division.
def _histogram_sql(values_sql: str, group: str | tuple[str, ...] | None = None, bins: int = BINS) -> str:
    groups = (group,) if isinstance(group, str) else tuple(group or ())
    g = "".join(f"{c}, " for c in groups)
    by = f"GROUP BY {', '.join(groups)}" if groups else "HAVING count(*) > 0"
    on = "".join(f"v.{c} = e.{c} AND " for c in groups)
    return f"""
WITH vals AS ({values_sql}),
ranges AS (
  SELECT {g}CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals {by}
),
edges AS (
  SELECT {g}CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / {bins}) AS lower,
         CASE WHEN i = {bins - 1} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {bins}) END AS upper
  FROM ranges, range({bins}) t(i)
)
SELECT {g}bin, lower, upper,
       (SELECT count(*) FROM vals v
        WHERE {on}v.v >= e.lower AND (v.v < e.upper OR (e.bin = {bins - 1} AND v.v <= e.upper))) AS count
FROM edges e
"""


_P0_VALUES_SQL = "SELECT series, probability[1] AS v FROM paragraph_scores WHERE probability[1] IS NOT NULL"

SCORE_HISTOGRAM_SQL = _histogram_sql(_P0_VALUES_SQL)

GROUP_HISTOGRAMS_SQL = _histogram_sql(_P0_VALUES_SQL, group="series")

SERIES_MONTH_HISTOGRAMS_SQL = _histogram_sql(
    "SELECT series, CAST(date_trunc('month', date) AS DATE) AS month, probability[1] AS v "
    "FROM paragraph_scores WHERE probability[1] IS NOT NULL",
    group=("series", "month"),
)

SCORE_DENSITY_SQL = f"""
WITH vals AS ({_P0_VALUES_SQL}),
stats AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd FROM vals),
kernel AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM stats WHERE n >= 2 AND sd > 0),
grid AS (
  SELECT CAST(j AS INTEGER) AS point, lo + j * ((hi - lo) / {DENSITY_POINTS - 1}) AS x, n, h, lo, hi
  FROM kernel, range({DENSITY_POINTS}) t(j)
)
SELECT point, x,
       sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / {BINS} AS scaled
FROM grid, vals GROUP BY point, x, n, h, lo, hi
"""

SCORE_BANDS_SQL = f"""
WITH vals AS ({_P0_VALUES_SQL})
SELECT 'high' AS band, count(*) FILTER (WHERE v > {HIGH_BAND}) AS n FROM vals
UNION ALL SELECT 'low', count(*) FILTER (WHERE v < {LOW_BAND}) FROM vals
UNION ALL SELECT 'middle', count(*) FILTER (WHERE v >= {LOW_BAND} AND v <= {HIGH_BAND}) FROM vals
"""


def _values_of(sql: str) -> str:
    return f"SELECT p0 AS v FROM ({sql}) WHERE p0 IS NOT NULL"


def _top_histogram_sql() -> str:
    from presswork.operators.reports import TOP_CONFIDENT_SQL

    return _histogram_sql(_values_of(TOP_CONFIDENT_SQL))


def _mistake_histogram_sql() -> str:
    from presswork.operators.reports import MISTAKES_SQL

    return _histogram_sql(_values_of(MISTAKES_SQL))


TOP_HISTOGRAM_SQL = _top_histogram_sql()

MISTAKE_HISTOGRAM_SQL = _mistake_histogram_sql()

"""Hourly electricity-load jobs per zone.

The *series* of a zone holds one reading per hour present: the mean of the
hour's non-NULL ``mw`` values (a repeated hour is averaged, an hour without a
value is absent), ordered by time. Row-order operations partition by zone: a
zone's series is bounded by its time span (about 17,500 hours for two years),
so a zone always fits one task, while the number of zones grows with the data.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.functions.columns import seconds_between
from spindle.models.evaluation import regression_metrics, reported
from spindle.sources.tables import read_table

WINDOW = 200
CHUNK = 1000  # readings whose windows are built together
TRAIN_SHARE = 0.9


def zone_series(raw: DataFrame) -> DataFrame:
    """(zone, ts, mw): one mean reading per zone and hour with a value."""
    return (raw.groupBy("zone", "ts").agg(F.avg("mw").alias("mw"))
            .where(F.col("mw").isNotNull()))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_series(read_table(spark, data_dir, "hourly_load"))


SERIES_CTE = """
series AS (SELECT zone, ts, avg(mw) AS mw FROM hourly_load GROUP BY zone, ts HAVING count(mw) > 0)
"""

def _by_time():
    return Window.partitionBy("zone").orderBy("ts")


# ---------------------------------------------------------------- windows and splits


def numbered(series: DataFrame) -> DataFrame:
    """Add ``_i``, the reading's place in its zone from 0. Each month of a zone is
    numbered on its own; only the months' sizes are added up per zone."""
    months = series.withColumn("_month", F.date_trunc("month", "ts"))
    earlier = Window.partitionBy("_z").orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    starts = (months.groupBy(F.col("zone").alias("_z"), F.col("_month").alias("_m")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    within = F.row_number().over(Window.partitionBy("zone", "_month").orderBy("ts"))
    return (months.withColumn("_k", within - 1)
            .join(starts, F.col("zone").eqNullSafe(F.col("_z")) & F.col("_month").eqNullSafe(F.col("_m")))
            .select(*series.columns, (F.col("_start") + F.col("_k")).alias("_i")))


def lag_windows(series: DataFrame, length: int = WINDOW, chunk: int = CHUNK, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per zone and reading with at least ``length`` earlier readings:
    (zone, window_start, ts, inputs, target), where ``inputs`` are the
    ``length`` readings before the target reading at ``ts``, and the target
    reading's ``keep`` columns.

    A zone is cut into chunks of ``chunk`` readings. A chunk also holds the ``length``
    readings after it, so the windows that start in it are cut from it alone, and no
    task gathers more than a chunk however long the series is.
    """
    first = F.floor(F.greatest(F.col("_i") - length, F.lit(0)) / chunk)
    chunks = numbered(series).withColumn("_chunk", F.explode(F.sequence(first, F.floor(F.col("_i") / chunk))))
    arr = (chunks.groupBy("zone", "_chunk").agg(F.array_sort(F.collect_list(F.struct("_i", "ts", "mw", *keep))).alias("_s"))
           .select("zone", *[F.col(f"_s.{c}").alias(f"_{c}") for c in ("ts", "mw", *keep)])
           .where(F.size("_mw") > length))
    cut = F.transform(
        F.sequence(F.lit(length), F.size("_mw") - 1),
        lambda j: F.struct(F.element_at("_ts", j - length + 1).alias("window_start"),
                           F.element_at("_ts", j + 1).alias("ts"),
                           F.slice("_mw", j - length + 1, length).alias("inputs"),
                           F.element_at("_mw", j + 1).alias("target"),
                           *[F.element_at(f"_{c}", j + 1).alias(c) for c in keep]))
    return arr.select("zone", F.inline(cut))


def sequence_windows(series: DataFrame, length: int = WINDOW, horizon: int = 1) -> DataFrame:
    """Per zone, windows of ``length`` consecutive readings with the next
    reading as target; incomplete windows dropped."""
    return lag_windows(series, length).select("zone", "window_start", "inputs", "target")


def load_sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_windows(_series(spark, data_dir))


LOAD_SEQUENCE_WINDOWS_SQL = f"""
WITH {SERIES_CTE},
w AS (SELECT zone, ts AS window_start,
             list(mw) OVER (PARTITION BY zone ORDER BY ts ROWS BETWEEN CURRENT ROW AND 199 FOLLOWING) AS inputs,
             lead(mw, 200) OVER (PARTITION BY zone ORDER BY ts) AS target FROM series)
SELECT * FROM w WHERE target IS NOT NULL
"""


def time_split(series: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """Adds ``part``: the first floor(share * m) readings of each zone are
    'train', the rest 'test'; also the reading's 1-based index ``i``."""
    m = Window.partitionBy("zone")
    return (series.withColumn("i", F.row_number().over(_by_time()))
            .withColumn("_m", F.count(F.lit(1)).over(m))
            .withColumn("part", F.when(F.col("i") <= F.floor(F.col("_m") * share), "train").otherwise("test"))
            .drop("_m"))


def load_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_split(_series(spark, data_dir)).select("zone", "ts", "mw", "part")


LOAD_TIME_SPLIT_SQL = f"""
WITH {SERIES_CTE}
SELECT zone, ts, mw, CASE WHEN row_number() OVER (PARTITION BY zone ORDER BY ts)
                               <= floor(0.9 * count(*) OVER (PARTITION BY zone)) THEN 'train' ELSE 'test' END AS part
FROM series
"""


def min_max_scaled(split: DataFrame) -> DataFrame:
    """Scale each zone by its training min and max; ``restored`` inverts it."""
    z = Window.partitionBy("zone")
    lo = F.min(F.when(F.col("part") == "train", F.col("mw"))).over(z)
    hi = F.max(F.when(F.col("part") == "train", F.col("mw"))).over(z)
    s = split.withColumn("lo", lo).withColumn("hi", hi)
    span = F.col("hi") - F.col("lo")
    scaled = F.when(span != 0, (F.col("mw") - F.col("lo")) / span).otherwise(F.lit(0.0))
    return (s.withColumn("scaled", scaled)
            .withColumn("restored", F.col("scaled") * span + F.col("lo")))


def load_min_max_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    s = min_max_scaled(time_split(_series(spark, data_dir)))
    return s.select("zone", "ts", "mw", "scaled", "restored")


LOAD_MIN_MAX_SCALED_SQL = f"""
WITH {SERIES_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY ts)
                <= floor(0.9 * count(*) OVER (PARTITION BY zone)) AS tr FROM series),
b AS (SELECT *, min(mw) FILTER (WHERE tr) OVER (PARTITION BY zone) AS lo,
                max(mw) FILTER (WHERE tr) OVER (PARTITION BY zone) AS hi FROM p),
s AS (SELECT *, CASE WHEN hi <> lo THEN (mw - lo) / (hi - lo) ELSE 0 END AS scaled FROM b)
SELECT zone, ts, mw, scaled, scaled * (hi - lo) + lo AS restored FROM s
"""


# ---------------------------------------------------------------- calendar views


def load_daily_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total per zone on a complete calendar from the zone's first to
    last date; days without readings give 0."""
    s = _series(spark, data_dir).withColumn("date", F.to_date("ts"))
    daily = s.groupBy("zone", "date").agg(F.sum("mw").alias("mwh"), F.count(F.lit(1)).alias("readings"))
    spine = (daily.groupBy("zone").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
             .select("zone", F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("date")))
    return (spine.join(daily, ["zone", "date"], "left")
            .select("zone", "date", F.coalesce("mwh", F.lit(0.0)).alias("mwh"),
                    F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")))


LOAD_DAILY_RESAMPLE_SQL = f"""
WITH {SERIES_CTE},
d AS (SELECT zone, CAST(ts AS DATE) AS date, sum(mw) AS mwh, count(*) AS readings FROM series GROUP BY 1, 2),
sp AS (SELECT zone, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
       FROM d GROUP BY zone)
SELECT sp.zone, sp.date, coalesce(d.mwh, 0) AS mwh, coalesce(d.readings, 0) AS readings
FROM sp LEFT JOIN d USING (zone, date)
"""


def load_lag_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the previous present reading and the hours since it."""
    s = _series(spark, data_dir)
    prev_mw = F.lag("mw").over(_by_time())
    prev_ts = F.lag("ts").over(_by_time())
    gap = (seconds_between(prev_ts, F.col("ts")) / 3600).cast("bigint")
    return s.select("zone", "ts", "mw", (F.col("mw") - prev_mw).alias("diff"), gap.alias("gap_hours"))


LOAD_LAG_DIFFERENCE_SQL = f"""
WITH {SERIES_CTE}
SELECT zone, ts, mw, mw - lag(mw) OVER (PARTITION BY zone ORDER BY ts) AS diff,
       CAST((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY zone ORDER BY ts))) // 3600000000 AS BIGINT) AS gap_hours
FROM series
"""


LATITUDE = 47.61
DAYLIGHT_EPOCH = "2000-12-21"


def daylight_hours(date_col, latitude: float = LATITUDE):
    """Hours of daylight: m = 1 - tan(lat) tan(23.44 deg cos(2 pi d / 365.25)),
    24 acos(1 - clip(m, 0, 2)) / pi, with d days since 2000-12-21."""
    d = F.datediff(date_col, F.lit(DAYLIGHT_EPOCH).cast("date"))
    axis = F.lit(math.radians(23.44)) * F.cos(F.lit(2 * math.pi) * d / 365.25)
    m = F.lit(1.0) - F.lit(math.tan(math.radians(latitude))) * F.tan(axis)
    clipped = F.least(F.greatest(m, F.lit(0.0)), F.lit(2.0))
    return F.lit(24.0) * F.acos(F.lit(1.0) - clipped) / math.pi


def calendar_features(dates: DataFrame, date_col: str = "date", latitude: float = LATITUDE) -> DataFrame:
    """Weekday (Monday = 0), weekend flag, years since the first date and daylight."""
    first = dates.agg(F.min(date_col).alias("_d0"))
    return (dates.crossJoin(F.broadcast(first))
            .select(F.col(date_col).alias("date"), F.weekday(date_col).cast("int").alias("weekday"),
                    (F.weekday(date_col) >= 5).alias("weekend"),
                    (F.datediff(date_col, "_d0") / 365.25).alias("years"),
                    daylight_hours(F.col(date_col), latitude).alias("daylight_hours")))


def load_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = _series(spark, data_dir).select(F.to_date("ts").alias("date")).distinct()
    return calendar_features(dates)


LOAD_CALENDAR_FEATURES_SQL = f"""
WITH {SERIES_CTE},
d AS (SELECT DISTINCT CAST(ts AS DATE) AS date FROM series),
f AS (SELECT min(date) AS d0 FROM d)
SELECT date, CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS weekday, (dayofweek(date) + 6) % 7 >= 5 AS weekend,
       (date - d0) / 365.25 AS years,
       24 * acos(1 - least(greatest(1 - tan(radians({LATITUDE})) * tan(radians(23.44) * cos(2 * pi()
         * (date - DATE '{DAYLIGHT_EPOCH}') / 365.25)), 0), 2)) / pi() AS daylight_hours
FROM d, f
"""


# ---------------------------------------------------------------- transforms and trends


def box_cox(series: DataFrame, lam: float = 0.2222, shift: float = 0.0001) -> DataFrame:
    """Box-Cox scaled by the zone's geometric mean g: (y^l - 1) / (l g^(l-1)),
    or g ln y at l = 0; y = mw + shift, non-positive y gives NULL."""
    y = F.col("mw") + shift
    s = series.withColumn("_y", F.when(y > 0, y))
    g = s.groupBy("zone").agg(F.exp(F.avg(F.log("_y"))).alias("_g"))
    j = s.join(g, "zone")
    if lam == 0:
        z = F.col("_g") * F.log("_y")
    else:
        z = (F.pow("_y", lam) - 1) / (F.lit(lam) * F.pow("_g", lam - 1))
    return j.select("zone", "ts", z.alias("z"))


def load_box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_cox(_series(spark, data_dir))


LOAD_BOX_COX_SQL = f"""
WITH {SERIES_CTE},
y AS (SELECT zone, ts, CASE WHEN mw + 0.0001 > 0 THEN mw + 0.0001 END AS y FROM series),
g AS (SELECT zone, exp(avg(ln(y))) AS g FROM y GROUP BY zone)
SELECT zone, ts, (pow(y, 0.2222) - 1) / (0.2222 * pow(g, 0.2222 - 1)) AS z FROM y JOIN g USING (zone)
"""


def zone_load_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of daily mean load on days since the zone's first date."""
    s = _series(spark, data_dir).withColumn("date", F.to_date("ts"))
    daily = s.groupBy("zone", "date").agg(F.avg("mw").alias("y"))
    first = daily.groupBy("zone").agg(F.min("date").alias("d0"))
    pts = daily.join(first, "zone").select("zone", "y", F.datediff("date", "d0").cast("double").alias("x"))
    return pts.groupBy("zone").agg(F.count(F.lit(1)).alias("days"),
                                   F.regr_slope("y", "x").alias("slope"),
                                   F.regr_intercept("y", "x").alias("intercept"))


ZONE_LOAD_TREND_SQL = f"""
WITH {SERIES_CTE},
d AS (SELECT zone, CAST(ts AS DATE) AS date, avg(mw) AS y FROM series GROUP BY 1, 2),
p AS (SELECT zone, y, CAST(date - min(date) OVER (PARTITION BY zone) AS DOUBLE) AS x FROM d)
SELECT zone, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM p GROUP BY zone
"""


def local_linear_smooth(points: DataFrame, by: list[str], x: str, y: str, grid: list[int],
                        span: float = 0.75) -> DataFrame:
    """Tricube-weighted local line at each grid point (x takes integer values).

    Everything is computed from per-(group, x) counts and sums, so the work
    after one aggregation is (groups x distinct x x grid points) whatever the
    number of rows: h is the smallest |x - g| covering ``span`` of the points
    (a count quantile, no interpolation) and the weighted moments follow from
    the per-x sums.
    """
    per_x = points.groupBy(*by, x).agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"))
    tot = per_x.groupBy(*by).agg(F.sum("n").alias("_tot"))
    g = per_x.join(tot, by).select(*by, x, "n", "sy", "_tot",
                                   F.explode(F.array(*[F.lit(v) for v in grid])).alias("g"))
    g = g.withColumn("d", F.abs(F.col(x) - F.col("g")).cast("double"))
    # h: the smallest distance d whose cumulative count reaches ceil(span * N)
    cum = (g.groupBy(*by, "g", "_tot", "d").agg(F.sum("n").alias("nd"))
           .withColumn("c", F.sum("nd").over(Window.partitionBy(*by, "g").orderBy("d")
                                            .rowsBetween(Window.unboundedPreceding, 0))))
    h = (cum.where(F.col("c") >= F.ceil(F.col("_tot") * span))
         .groupBy(*by, "g").agg(F.min("d").alias("h")))
    j = g.join(h, [*by, "g"])
    w = F.when((F.col("h") > 0) & (F.col("d") < F.col("h")),
               F.pow(1 - F.pow(F.col("d") / F.col("h"), 3), 3)).otherwise(
        F.when((F.col("h") == 0) & (F.col("d") == 0), F.lit(1.0)).otherwise(F.lit(0.0)))
    xx = F.col(x).cast("double")
    m = j.withColumn("w", w).groupBy(*by, "g").agg(
        F.sum(F.col("w") * F.col("n")).alias("sw"), F.sum(F.col("w") * F.col("n") * xx).alias("swx"),
        F.sum(F.col("w") * F.col("sy")).alias("swy"), F.sum(F.col("w") * F.col("n") * xx * xx).alias("swxx"),
        F.sum(F.col("w") * xx * F.col("sy")).alias("swxy"))
    den = F.col("sw") * F.col("swxx") - F.col("swx") * F.col("swx")
    slope = (F.col("sw") * F.col("swxy") - F.col("swx") * F.col("swy")) / den
    intercept = (F.col("swy") - slope * F.col("swx")) / F.col("sw")
    fitted = F.when(F.abs(den) > 1e-12 * F.col("sw") * F.col("sw"), intercept + slope * F.col("g")) \
        .otherwise(F.col("swy") / F.col("sw"))
    return m.select(*by, F.col("g").cast("int").alias(x), fitted.alias("fitted"))


def load_daily_profile_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _series(spark, data_dir).select("zone", F.hour("ts").alias("hour"), "mw")
    return local_linear_smooth(pts, ["zone"], "hour", "mw", list(range(24)))


def load_gradient_descent(spark: SparkSession, data_dir: str, rate: float = 0.0001,
                          steps: int = 20) -> DataFrame:
    """Full-batch gradient descent on MSE for y = w x + b (first zone by name,
    x = hour / 23, y = mw / 1000). The loss and both gradients are linear in
    five moments of (x, y), so one distributed aggregation feeds all steps,
    which are unrolled as column expressions on that one-row result."""
    s = _series(spark, data_dir)
    first = s.agg(F.min("zone").alias("zone"))
    pts = (s.join(first, "zone", "left_semi")
           .select((F.hour("ts") / 23.0).alias("x"), (F.col("mw") / 1000.0).alias("y")))
    mom = pts.agg(F.avg("x").alias("ex"), F.avg(F.col("x") * F.col("x")).alias("exx"),
                  F.avg("y").alias("ey"), F.avg(F.col("x") * F.col("y")).alias("exy"),
                  F.avg(F.col("y") * F.col("y")).alias("eyy"))
    ex, exx, ey, exy, eyy = (F.col(c) for c in ["ex", "exx", "ey", "exy", "eyy"])
    w, b = F.lit(0.0), F.lit(0.0)
    rows = []
    cur = mom
    for t in range(1, steps + 1):
        loss = w * w * exx + 2 * w * b * ex + b * b - 2 * w * exy - 2 * b * ey + eyy
        gw = 2 * (w * exx + b * ex - exy)
        gb = 2 * (w * ex + b - ey)
        cur = (cur.withColumn(f"l{t}", loss).withColumn(f"w{t}", w - rate * gw)
               .withColumn(f"b{t}", b - rate * gb))
        w, b = F.col(f"w{t}"), F.col(f"b{t}")
        rows.append(F.struct(F.lit(t).alias("step"), F.col(f"l{t}").alias("loss"), w.alias("w"), b.alias("b")))
    return cur.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------- forecasting


def load_forecast_next_hour(spark: SparkSession, data_dir: str, length: int = WINDOW) -> DataFrame:
    """Next-hour forecast from the previous ``length`` scaled readings.

    Scaling uses each zone's training readings only. A linear model over the
    lag window is fitted on windows lying wholly in the training part and
    applied to every test reading that has ``length`` earlier readings.
    Predictions are returned in megawatts; their RMSE, MAE and R2 are logged."""
    s = min_max_scaled(time_split(_series(spark, data_dir)))
    scaled = s.select("zone", "ts", F.col("scaled").alias("mw"), F.col("mw").alias("actual"), "part", "lo", "hi")
    lagged = (lag_windows(scaled, length, keep=("actual", "part", "lo", "hi"))
              .withColumn("features", array_to_vector("inputs")))
    train = lagged.where(F.col("part") == "train")
    test = lagged.where(F.col("part") == "test")
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=1e-4,
                             elasticNetParam=0.0, solver="normal").fit(train)
    pred = model.transform(test)
    span = F.col("hi") - F.col("lo")
    pred = pred.select("zone", "ts", "actual", (F.col("prediction") * span + F.col("lo")).alias("predicted"))
    return reported("load_forecast_next_hour", pred, lambda p: regression_metrics(p, "actual", "predicted"))


def load_boosted_regression(spark: SparkSession, data_dir: str, max_iter: int = 50) -> DataFrame:
    """Gradient-boosted trees on calendar and lag features, with row and
    column subsampling and early stopping on a validation slice of the
    training part; scored on the test part."""
    s = time_split(_series(spark, data_dir))
    feats = (s.withColumn("lag1", F.lag("mw", 1).over(_by_time()))
             .withColumn("lag24", F.lag("mw", 24).over(_by_time()))
             .withColumn("lag168", F.lag("mw", 168).over(_by_time()))
             .withColumn("hour", F.hour("ts").cast("double"))
             .withColumn("weekday", F.weekday("ts").cast("double"))
             .withColumn("month", F.month("ts").cast("double"))
             .where(F.col("lag168").isNotNull()))
    cols = ["lag1", "lag24", "lag168", "hour", "weekday", "month"]
    feats = feats.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))
    m = Window.partitionBy("zone", "part")
    feats = feats.withColumn("_k", F.row_number().over(_by_time())).withColumn("_n", F.count(F.lit(1)).over(m))
    train = feats.where(F.col("part") == "train").withColumn(
        "is_valid", F.col("_k") > F.col("_n") * 0.9)
    gbt = GBTRegressor(featuresCol="features", labelCol="mw", maxIter=max_iter, maxDepth=5,
                       subsamplingRate=0.8, featureSubsetStrategy="0.8", validationIndicatorCol="is_valid",
                       validationTol=0.01, seed=42)
    model = gbt.fit(train)
    return model.transform(feats.where(F.col("part") == "test")).select(
        "zone", "ts", F.col("mw").alias("actual"), F.col("prediction").alias("predicted"))

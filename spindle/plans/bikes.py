"""Bike-share jobs: trip durations and distances, usage profiles, station
shares, box-plot and density statistics, tests on durations, station graphs.

A *trip* is one distinct ``trip_id`` (repeated rows are copies). Station names
are compared exactly: a trailing space makes another station. The station
table is a fixed-size dimension (a few hundred rows), so it is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions.columns import (haversine_km, hours_of_day, minutes_between, normal_pdf,
                                       seeded_hash)
from spindle.functions.distributions import t_two_sided_p_udf
from spindle.functions.text import trim_whitespace
from spindle.operators.dedup import drop_copies, first_by_key_sql
from spindle.operators.quantiles import join_null_safe, moments, quantiles_of_counts, value_counts
from spindle.operators.ranking import top_k
from spindle.operators.relational import canonicalize
from spindle.operators.resampling import bootstrap_lines, bootstrap_regression, permutation_mean_difference
from spindle.plans.load import daylight_hours
from spindle.session import scratch_path
from spindle.sources.files import csv_sink, read_lines, write_lines
from spindle.sources.tables import read_table

TRIP_COLS = ["sdate", "edate", "sstation", "estation", "bikeno", "client"]
SEED = 42


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_copies(read_table(spark, data_dir, "bike_trips"), ["trip_id"])


def _durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trips(spark, data_dir).withColumn(
        "duration_min", minutes_between(F.col("sdate"), F.col("edate")))


TRIPS_CTE = f"""
trips AS {first_by_key_sql('bike_trips', ['trip_id'], TRIP_COLS)},
dur AS (SELECT *, (epoch_us(edate) - epoch_us(sdate)) / 60e6 AS duration_min FROM trips)
"""

_HAV_SQL = ("CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL AND e.lat IS NOT NULL AND e.lon IS NOT NULL"
            " THEN 2 * 6371 * asin(sqrt(least(greatest(pow(sin((radians(e.lat) - radians(s.lat)) / 2), 2)"
            " + cos(radians(s.lat)) * cos(radians(e.lat)) * pow(sin((radians(e.lon) - radians(s.lon)) / 2), 2),"
            " 0), 1))) END")


# ---------------------------------------------------------------- distances


def trip_distances(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach start and end coordinates by exact station name and compute the
    great-circle distance (NULL when either end is unknown)."""
    st = stations.select("station_name", "lat", "lon")
    s = F.broadcast(st.select(F.col("station_name").alias("sstation"), F.col("lat").alias("s_lat"),
                              F.col("lon").alias("s_lon")))
    e = F.broadcast(st.select(F.col("station_name").alias("estation"), F.col("lat").alias("e_lat"),
                              F.col("lon").alias("e_lon")))
    j = trips.join(s, "sstation", "left").join(e, "estation", "left")
    return j.withColumn("distance_km", haversine_km(F.col("s_lat"), F.col("s_lon"),
                                                    F.col("e_lat"), F.col("e_lon")))


def bike_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in minutes and great-circle kilometres of every trip."""
    j = trip_distances(_durations(spark, data_dir), read_table(spark, data_dir, "bike_stations"))
    return j.select("trip_id", "client", "sstation", "estation", "duration_min", "distance_km")


BIKE_TRIP_DISTANCES_SQL = f"""
WITH {TRIPS_CTE}
SELECT d.trip_id, d.client, d.sstation, d.estation, d.duration_min, {_HAV_SQL} AS distance_km
FROM dur d LEFT JOIN bike_stations s ON d.sstation = s.station_name
LEFT JOIN bike_stations e ON d.estation = e.station_name
"""


# ---------------------------------------------------------------- usage profiles


def trip_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per client type, weekday (1 = Sunday) and start hour."""
    t = _trips(spark, data_dir)
    return (t.groupBy("client", F.dayofweek("sdate").alias("weekday"), F.hour("sdate").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


TRIP_TIME_PROFILE_SQL = f"""
WITH {TRIPS_CTE}
SELECT client, CAST(dayofweek(sdate) + 1 AS INTEGER) AS weekday, CAST(hour(sdate) AS INTEGER) AS hour,
       count(*) AS trips
FROM trips GROUP BY 1, 2, 3
"""


def station_destination_share(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """End stations receiving more than ``min_share`` of a start station's trips."""
    t = _trips(spark, data_dir)
    pairs = t.groupBy("sstation", "estation").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("sstation").agg(F.sum("n").alias("total"))
    return (pairs.where(F.col("estation").isNotNull()).join(totals, "sstation")
            .where(F.col("n") > F.lit(min_share) * F.col("total"))
            .select("sstation", "estation", "n", "total",
                    (F.col("n") / F.col("total")).alias("share")))


STATION_DESTINATION_SHARE_SQL = f"""
WITH {TRIPS_CTE},
p AS (SELECT sstation, estation, count(*) AS n FROM trips GROUP BY 1, 2),
t AS (SELECT sstation, sum(n) AS total FROM p GROUP BY 1)
SELECT p.sstation, p.estation, p.n, t.total::BIGINT AS total, p.n / t.total AS share
FROM p JOIN t USING (sstation) WHERE p.estation IS NOT NULL AND p.n / t.total > 0.05
"""


def client_station_balance(spark: SparkSession, data_dir: str, min_count: int = 20,
                           k: int = 10) -> DataFrame:
    """The k start stations whose use is most lopsided between registered and
    casual riders, by |ln(registered / casual)|."""
    t = _trips(spark, data_dir)
    per = (t.groupBy("sstation")
           .agg(F.count(F.when(F.col("client") == "Registered", 1)).alias("registered"),
                F.count(F.when(F.col("client") == "Casual", 1)).alias("casual"))
           .where((F.col("registered") >= min_count) & (F.col("casual") >= min_count))
           .withColumn("balance", F.abs(F.log(F.col("registered") / F.col("casual")))))
    best = per.orderBy(F.col("balance").desc(), F.col("sstation").asc()).limit(k)
    w = Window.orderBy(F.col("balance").desc(), F.col("sstation").asc())
    # ``best`` holds at most k rows.
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "sstation", "registered",
                       "casual", "balance")


CLIENT_STATION_BALANCE_SQL = f"""
WITH {TRIPS_CTE},
p AS (SELECT sstation, count(*) FILTER (WHERE client = 'Registered') AS registered,
             count(*) FILTER (WHERE client = 'Casual') AS casual FROM trips GROUP BY 1),
q AS (SELECT *, abs(ln(registered / casual)) AS balance FROM p WHERE registered >= 20 AND casual >= 20)
SELECT CAST(row_number() OVER (ORDER BY balance DESC, sstation) AS INTEGER) AS rank,
       sstation, registered, casual, balance
FROM q ORDER BY balance DESC, sstation LIMIT 10
"""


def distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct end stations per start station, with NULL counted as a value and without."""
    t = _trips(spark, data_dir)
    return (t.groupBy("sstation")
            .agg(F.count_distinct("estation").alias("nn"),
                 F.max(F.col("estation").isNull().cast("int")).alias("has_null"))
            .select("sstation", (F.col("nn") + F.col("has_null")).cast("bigint").alias("destinations"),
                    F.col("nn").cast("bigint").alias("destinations_non_null")))


DISTINCT_DESTINATIONS_SQL = f"""
WITH {TRIPS_CTE}
SELECT sstation, count(DISTINCT estation) + max(CASE WHEN estation IS NULL THEN 1 ELSE 0 END) AS destinations,
       count(DISTINCT estation) AS destinations_non_null
FROM trips GROUP BY sstation
"""


# ---------------------------------------------------------------- station names

# Street-type patterns, matched as whole case-sensitive words.
STREET_PATTERNS = [
    ("street", ["St", "Street"]),
    ("road", ["Rd", "Road"]),
    ("avenue", ["Ave", "Avenue"]),
    ("boulevard", ["Blvd"]),
    ("drive", ["Dr"]),
    ("lane", ["Ln"]),
    ("place", ["Pl"]),
]


def whole_word_pattern(words: list[str]) -> str:
    return r"(^|[^\p{L}])(" + "|".join(words) + r")([^\p{L}]|$)"


def pattern_census(df: DataFrame, col: str, patterns: list[tuple[str, str]]) -> DataFrame:
    """Rows matching each named regex, and rows matching none, in one scan."""
    hits = [F.coalesce(F.col(col).rlike(p), F.lit(False)) for _, p in patterns]
    none = ~F.greatest(*hits) if len(hits) > 1 else ~hits[0]
    aggs = [F.count_if(h).alias(name) for (name, _), h in zip(patterns, hits)] + [F.count_if(none).alias("none")]
    names = [n for n, _ in patterns] + ["none"]
    wide = df.agg(*aggs)
    return wide.unpivot([], names, "pattern", "names").select("pattern", F.col("names").cast("bigint"))


def station_name_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names per street-type pattern, and names matching none."""
    st = read_table(spark, data_dir, "bike_stations")
    return pattern_census(st, "station_name", [(n, whole_word_pattern(w)) for n, w in STREET_PATTERNS])


STATION_NAME_PATTERNS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS pattern, count(*) FILTER (WHERE regexp_matches(station_name, '{whole_word_pattern(w)}')) AS names FROM bike_stations"
     for n, w in STREET_PATTERNS]
    + ["SELECT 'none' AS pattern, count(*) FILTER (WHERE NOT (" + " OR ".join(
        f"regexp_matches(station_name, '{whole_word_pattern(w)}')" for _, w in STREET_PATTERNS)
       + ")) AS names FROM bike_stations"])


# ---------------------------------------------------------------- duration statistics


def box_stats(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count per group (NULL
    group kept)."""
    counts = value_counts(df, by, value)
    q = quantiles_of_counts(counts, by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    v, low, high = F.col("_v"), F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return join_null_safe(counts, q, by).groupBy(*by, "q1", "median", "q3").agg(
        F.sum("_c").alias("n"), F.min(F.when(v >= low, v)).alias("lower_whisker"),
        F.max(F.when(v <= high, v)).alias("upper_whisker"),
        F.sum(F.when((v < low) | (v > high), F.col("_c")).otherwise(0)).alias("outliers"))


def trip_duration_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of trip duration per client type."""
    out = box_stats(_durations(spark, data_dir), ["client"], "duration_min")
    return out.select("client", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


TRIP_DURATION_BOX_STATS_SQL = f"""
WITH {TRIPS_CTE},
q AS (SELECT client, quantile_cont(duration_min, 0.25) AS q1, quantile_cont(duration_min, 0.5) AS median,
             quantile_cont(duration_min, 0.75) AS q3 FROM dur GROUP BY client)
SELECT q.client, count(*) AS n, q.q1, q.median, q.q3,
       min(d.duration_min) FILTER (WHERE d.duration_min >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(d.duration_min) FILTER (WHERE d.duration_min <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE d.duration_min < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR d.duration_min > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM dur d JOIN q ON d.client IS NOT DISTINCT FROM q.client
GROUP BY q.client, q.q1, q.median, q.q3
"""


def kernel_density(df: DataFrame, by: list[str], x: str, grid: list[float], adjust: float = 1.0) -> DataFrame:
    """Gaussian kernel density per group on a grid, bandwidth
    adjust * 0.9 * min(sd, IQR / 1.34) * n^(-1/5).

    Values are first reduced to (group, value, count); the grid is applied to
    the distinct values only, so the work is bounded by the number of
    distinct values, not by the number of rows.
    """
    counts = value_counts(df, by, x)
    q = quantiles_of_counts(counts, by, {"_q1": 0.25, "_q3": 0.75})
    sd = F.when(F.col("_n") > 1, F.sqrt(F.col("_m2") / (F.col("_n") - 1)))
    bw = join_null_safe(moments(counts, by), q, by).withColumn(
        "bandwidth", F.lit(adjust * 0.9) * F.least(sd, (F.col("_q3") - F.col("_q1")) / 1.34)
        * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    j = join_null_safe(counts, bw.select(*by, "_n", "bandwidth"), by)
    g = F.explode(F.array(*[F.lit(float(v)) for v in grid])).alias("grid")
    pts = j.select(*by, "_v", "_c", "_n", "bandwidth", g)
    h = F.col("bandwidth")
    k = F.when(h > 0, F.col("_c") * normal_pdf((F.col("grid") - F.col("_v")) / h))
    return (pts.groupBy(*by, "grid", "bandwidth", "_n")
            .agg(F.sum(k).alias("_s"))
            .select(*by, "grid", (F.col("_s") / (F.col("_n") * h)).alias("density"), "bandwidth"))


HOUR_GRID = [i * 0.25 for i in range(97)]


def trip_hour_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of trip start time of day per client type, quarter-hour grid."""
    t = _trips(spark, data_dir).where(F.col("client").isNotNull()).select(
        "client", hours_of_day(F.col("sdate")).alias("x"))
    return kernel_density(t, ["client"], "x", HOUR_GRID).select(
        "client", F.col("grid").alias("grid_hour"), "density", "bandwidth")


TRIP_HOUR_DENSITY_SQL = f"""
WITH {TRIPS_CTE},
x AS (SELECT client, hour(sdate) + minute(sdate) / 60.0 + second(sdate) / 3600.0 AS x
      FROM trips WHERE client IS NOT NULL),
bw AS (SELECT client, count(*) AS n,
              0.9 * least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34)
              * pow(count(*), -0.2) AS h FROM x GROUP BY client),
g AS (SELECT range * 0.25 AS g FROM range(0, 97))
SELECT bw.client, g.g AS grid_hour,
       sum(exp(-0.5 * pow((g.g - x.x) / bw.h, 2)) / sqrt(2 * pi())) / (bw.n * bw.h) AS density,
       bw.h AS bandwidth
FROM bw JOIN x USING (client) CROSS JOIN g
GROUP BY bw.client, g.g, bw.h, bw.n
"""


# ---------------------------------------------------------------- two-group tests


def _group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _durations(spark, data_dir).where(F.col("client").isNotNull())
    return d.groupBy("client").agg(F.count(F.lit(1)).alias("n"), F.avg("duration_min").alias("mean"),
                                   F.var_samp("duration_min").alias("var"))


def _first_second(g: DataFrame) -> DataFrame:
    """Collapse per-group moments (two groups) into one row, first and second
    in ascending group order."""
    return g.agg(
        F.min("client").alias("first_group"), F.max("client").alias("second_group"),
        F.min_by("mean", "client").alias("mean_first"), F.max_by("mean", "client").alias("mean_second"),
        F.min_by("n", "client").alias("n_first"), F.max_by("n", "client").alias("n_second"),
        F.min_by("var", "client").alias("var_first"), F.max_by("var", "client").alias("var_second"))


def duration_difference_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration of the second client group minus the first (sorted order)."""
    r = _first_second(_group_moments(spark, data_dir))
    return r.select("first_group", "second_group", "mean_first", "mean_second",
                    (F.col("mean_second") - F.col("mean_first")).alias("difference"))


DURATION_DIFFERENCE_OF_MEANS_SQL = f"""
WITH {TRIPS_CTE},
g AS (SELECT client, avg(duration_min) AS m FROM dur WHERE client IS NOT NULL GROUP BY client)
SELECT min(client) AS first_group, max(client) AS second_group,
       arg_min(m, client) AS mean_first, arg_max(m, client) AS mean_second,
       arg_max(m, client) - arg_min(m, client) AS difference
FROM g
"""


def duration_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided pooled-variance t test of mean duration between the two client groups."""
    r = _first_second(_group_moments(spark, data_dir))
    n1, n2 = F.col("n_first"), F.col("n_second")
    sp2 = ((n1 - 1) * F.col("var_first") + (n2 - 1) * F.col("var_second")) / (n1 + n2 - 2)
    t = (F.col("mean_first") - F.col("mean_second")) / F.sqrt(sp2 * (1.0 / n1 + 1.0 / n2))
    out = r.select(n1.alias("n_first"), n2.alias("n_second"), t.alias("t"),
                   (n1 + n2 - 2).cast("bigint").alias("df"))
    return out.withColumn("p_value", t_two_sided_p_udf(F.col("t"), F.col("df").cast("double")))


def duration_permutation_test(spark: SparkSession, data_dir: str, replicates: int = 1000,
                              seed: int = SEED) -> DataFrame:
    """Share of label shuffles whose difference in mean duration (second group
    minus first) is at or below the observed one."""
    d = _durations(spark, data_dir).where(F.col("client").isNotNull())
    return permutation_mean_difference(d, "trip_id", "client", "duration_min", replicates, seed)


def duration_bootstrap_slope(spark: SparkSession, data_dir: str, replicates: int = 1000,
                             seed: int = SEED) -> DataFrame:
    """Bootstrap spread of the least-squares line of duration on distance."""
    j = bike_trip_distances(spark, data_dir).where(F.col("distance_km").isNotNull())
    return bootstrap_lines(j, "trip_id", "distance_km", "duration_min", replicates, seed)


# ---------------------------------------------------------------- sample against population

DURATION_BINS = [(float("-inf"), 0.0), (0.0, 5.0), (5.0, 10.0), (10.0, 20.0), (20.0, 30.0),
                 (30.0, 60.0), (60.0, 120.0), (120.0, float("inf"))]


def _bin_index(v):
    expr = None
    for i, (lo, hi) in enumerate(DURATION_BINS):
        cond = (v >= lo) & (v < hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def trip_duration_sample_histogram(spark: SparkSession, data_dir: str, n: int = 1000,
                                   seed: int = SEED) -> DataFrame:
    """A seeded sample of exactly min(n, N) trips against all trips, on shared
    duration bins (all bins present)."""
    d = _durations(spark, data_dir).select("trip_id", _bin_index(F.col("duration_min")).alias("bin"))
    sample = d.orderBy(seeded_hash(seed, "trip_id"), "trip_id").limit(n)
    pop = d.groupBy("bin").agg(F.count(F.lit(1)).alias("population"))
    smp = sample.groupBy("bin").agg(F.count(F.lit(1)).alias("sample"))
    bins = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(DURATION_BINS)],
                                 "bin int, low double, high double")
    j = (F.broadcast(bins).join(pop, "bin", "left").join(smp, "bin", "left")
         .select("bin", "low", "high", F.coalesce("population", F.lit(0)).alias("population"),
                 F.coalesce("sample", F.lit(0)).alias("sample")))
    tot = Window.partitionBy()
    # Eight rows: the unpartitioned windows only total the bins.
    return j.select("bin", "low", "high", "population",
                    (F.col("population") / F.sum("population").over(tot)).alias("population_share"),
                    "sample", (F.col("sample") / F.sum("sample").over(tot)).alias("sample_share"))


# ---------------------------------------------------------------- station graphs

KM_PER_DEGREE = 6371.0 * 3.141592653589793 / 180.0


def _located_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_stations").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def station_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum spanning forest of stations joined by at least one trip (either
    direction, self-trips ignored), weighted by great-circle distance; ties by
    (weight, a, b). Borůvka rounds on Spark."""
    from spindle.operators.graph import minimum_spanning_forest

    st = _located_stations(spark, data_dir)
    t = _trips(spark, data_dir).where(F.col("estation").isNotNull() & (F.col("sstation") != F.col("estation")))
    pairs = t.select(F.least("sstation", "estation").alias("a"), F.greatest("sstation", "estation").alias("b")).distinct()
    sa = F.broadcast(st.select(F.col("station_name").alias("a"), F.col("lat").alias("alat"), F.col("lon").alias("alon")))
    sb = F.broadcast(st.select(F.col("station_name").alias("b"), F.col("lat").alias("blat"), F.col("lon").alias("blon")))
    edges = pairs.join(sa, "a").join(sb, "b").select(
        "a", "b", haversine_km(F.col("alat"), F.col("alon"), F.col("blat"), F.col("blon")).alias("weight"))
    nodes = st.select(F.col("station_name").alias("id"))
    mst = minimum_spanning_forest(spark, nodes, edges)
    total = mst.agg(F.sum("weight").alias("total_weight"))
    return mst.crossJoin(F.broadcast(total)).select("a", "b", "weight", "total_weight")


def station_rbf_affinity(spark: SparkSession, data_dir: str, sigma: float = 0.5, cutoff: float = 1.5) -> DataFrame:
    """Row-normalised Gaussian affinity exp(-d^2 / 2 sigma^2) between stations
    within ``cutoff`` km (self-loops included). Candidate pairs come from
    latitude bands one cutoff wide (a pair within the cutoff is never more
    than one band apart), not from all pairs."""
    st = _located_stations(spark, data_dir)
    band = F.floor(F.col("lat") * KM_PER_DEGREE / cutoff)
    left = st.select(F.col("station_name").alias("station_i"), F.col("lat").alias("ilat"), F.col("lon").alias("ilon"),
                     F.explode(F.array(band - 1, band, band + 1)).alias("band"))
    right = st.select(F.col("station_name").alias("station_j"), F.col("lat").alias("jlat"), F.col("lon").alias("jlon"),
                      band.alias("band"))
    d = haversine_km(F.col("ilat"), F.col("ilon"), F.col("jlat"), F.col("jlon"))
    pairs = (left.join(right, "band").select("station_i", "station_j", d.alias("distance_km"))
             .where(F.col("distance_km") <= cutoff)
             .withColumn("raw", F.exp(-F.col("distance_km") * F.col("distance_km") / (2 * sigma * sigma))))
    sums = pairs.groupBy("station_i").agg(F.sum("raw").alias("_s"))
    return pairs.join(sums, "station_i").select("station_i", "station_j", "distance_km",
                                                 (F.col("raw") / F.col("_s")).alias("affinity"))


STATION_RBF_AFFINITY_SQL = """
WITH st AS (SELECT * FROM bike_stations WHERE lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT s.station_name AS station_i, e.station_name AS station_j,
             2 * 6371 * asin(sqrt(least(greatest(pow(sin((radians(e.lat) - radians(s.lat)) / 2), 2)
             + cos(radians(s.lat)) * cos(radians(e.lat)) * pow(sin((radians(e.lon) - radians(s.lon)) / 2), 2), 0), 1)))
             AS distance_km FROM st s, st e),
q AS (SELECT *, exp(-distance_km * distance_km / (2 * 0.5 * 0.5)) AS raw FROM p WHERE distance_km <= 1.5)
SELECT station_i, station_j, distance_km, raw / sum(raw) OVER (PARTITION BY station_i) AS affinity FROM q
"""


# ---------------------------------------------------------------- station network from text


EDGE_SCHEMA = T.StructType([T.StructField("sstation", T.StringType()), T.StructField("estation", T.StringType())])


def write_trip_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """One text line per trip with a known end: start and end station."""
    write_lines(_trips(spark, data_dir).where(F.col("estation").isNotNull()).select(*EDGE_SCHEMA.names), out_dir)


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Undirected edges from text lines naming two nodes; repeated and reversed lines merge into one edge."""
    ends = F.least("sstation", "estation"), F.greatest("sstation", "estation")
    return (read_lines(spark, path, EDGE_SCHEMA).groupBy(ends[0].alias("station_a"), ends[1].alias("station_b"))
            .agg(F.count("*").alias("trips")))


def network_size(edges: DataFrame) -> DataFrame:
    """One row: the numbers of stations and edges."""
    return edges.select(F.explode(F.array("station_a", "station_b")).alias("station")).agg(
        F.countDistinct("station").alias("stations")).crossJoin(edges.agg(F.count("*").alias("edges")))


def station_edge_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The station network, loaded from text lines of trips."""
    out = out_dir or scratch_path(spark, "trip-lines")
    write_trip_lines(spark, data_dir, out)
    return read_edge_list(spark, out)


STATION_EDGE_LIST_SQL = f"""
WITH {TRIPS_CTE}
SELECT least(sstation, estation) AS station_a, greatest(sstation, estation) AS station_b, count(*) AS trips
FROM trips WHERE estation IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- busiest stations


def busiest_station_months(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Trips per month from the ``k`` busiest listed start stations; names may differ from the list by outer white space."""
    stations = read_table(spark, data_dir, "bike_stations").select(
        trim_whitespace("station_name").alias("raw"), trim_whitespace("station_name").alias("station"))
    trips = _trips(spark, data_dir).select(trim_whitespace("sstation").alias("station"), F.month("sdate").alias("month"))
    months = canonicalize(trips, "station", stations, "raw", "station").groupBy("station", "month").agg(F.count("*").alias("trips"))
    totals = months.groupBy("station").agg(F.sum("trips").alias("_all"))
    return months.join(top_k(totals, [F.desc("_all"), F.asc("station")], k), "station", "left_semi").select("station", "month", "trips")


BUSIEST_STATION_MONTHS_SQL = f"""
WITH {TRIPS_CTE},
named AS (SELECT regexp_replace(sstation, '^\\s+|\\s+$', '', 'g') AS station, month(sdate)::INTEGER AS month FROM trips),
listed AS (SELECT * FROM named WHERE station IN (SELECT regexp_replace(station_name, '^\\s+|\\s+$', '', 'g') FROM bike_stations)),
top AS (SELECT station FROM listed GROUP BY 1 ORDER BY count(*) DESC, station LIMIT 6)
SELECT station, month, count(*) AS trips FROM listed WHERE station IN (SELECT station FROM top) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- daily totals


DAY_TERMS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun", "daylight_hrs", "annual"]


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``date, total`` and the regression's terms for every date from the first to the last start."""
    counts = _trips(spark, data_dir).groupBy(F.to_date("sdate").alias("date")).agg(F.count("*").alias("_trips"))
    span = counts.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    dates = span.select("first", F.explode(F.sequence("first", "last")).alias("date"))
    weekdays = [(F.weekday("date") == i).cast("double").alias(name) for i, name in enumerate(DAY_TERMS[:7])]
    return (dates.join(counts, "date", "left")
            .select("date", F.coalesce("_trips", F.lit(0)).alias("total"), *weekdays,
                    daylight_hours(F.col("date")).alias("daylight_hrs"), (F.datediff("date", "first") / 365.0).alias("annual")))


def daily_trip_regression(spark: SparkSession, data_dir: str, replicates: int = 1000) -> DataFrame:
    """Least-squares effect of each term on the daily number of trips, with its bootstrap error over resampled days."""
    return bootstrap_regression(daily_totals(spark, data_dir), DAY_TERMS, "total", "date", replicates, SEED)


def write_daily_trip_predictions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every day's total beside the number of trips that the regression predicts."""
    days = daily_totals(spark, data_dir)
    effects = (bootstrap_regression(days, DAY_TERMS, "total", "date", 0, SEED)
               .agg(F.map_from_entries(F.collect_list(F.struct("term", "effect"))).alias("_effect")))  # nine entries
    predicted = reduce(lambda a, b: a + b, [F.col(t) * F.col("_effect")[t] for t in DAY_TERMS])
    out = days.crossJoin(F.broadcast(effects)).select("date", "total", predicted.alias("predicted"))
    csv_sink(out, out_dir)
    return out

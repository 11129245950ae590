"""Movie catalogue and rating jobs.

A *rating event* is one distinct ``rating_id``. Loaded rows may repeat an id,
and a repeat may carry a NULL rating; the event's rating is its non-NULL value
and events without one are ignored. Re-ratings of a movie by the same user
are separate events. Every job below starts from :func:`rating_events`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.columns import seeded_uniform, split_literal
from spindle.operators.dedup import first_by_key
from spindle.operators.ranking import page, rank_average
from spindle.operators.upsert import latest_per_key, upsert_into_folder
from spindle.sources.files import text_sink
from spindle.sources.tables import read_table

YEARS = list(range(2015, 2025))
SEED = 42


EVENT_FIELDS = ["user_id", "movie_id", "rated_at", "rating"]


def rating_events(ratings: DataFrame) -> DataFrame:
    """Distinct rating events with a non-NULL rating, one row per ``rating_id``.

    Copies of an id are expected to agree; if they do not, the smallest
    (user_id, movie_id, rated_at, rating) row is kept so the choice does not
    depend on load order. The aggregation on ``rating_id`` (a uniform key, no
    skew) runs with map-side partial aggregation.
    """
    known = ratings.where(F.col("rating").isNotNull()).select("rating_id", *EVENT_FIELDS)
    return first_by_key(known, ["rating_id"]).select("user_id", "movie_id", "rating", "rating_id", "rated_at")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_events(read_table(spark, data_dir, "movie_ratings"))


def genre_list(genres_col: str = "genres"):
    """Distinct genre names of a bar-separated genres value."""
    return F.array_distinct(split_literal(genres_col, "|"))


# DuckDB form of the rating events, shared by the SQL constants below.
EVENTS_CTE = """
ev AS (
  SELECT rating_id, user_id, movie_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY rating_id
                                 ORDER BY user_id, movie_id, rated_at, rating) AS rn_
    FROM movie_ratings WHERE rating IS NOT NULL)
  WHERE rn_ = 1)
"""


# ---------------------------------------------------------------- top rated


def top_rated_by_tag(items: DataFrame, events: DataFrame, tag: str, min_reviews: int) -> DataFrame:
    """Mean rating and review count of items carrying ``tag`` with more than
    ``min_reviews`` events, best first (ties by id).

    The aggregate is filtered before the join, so only qualifying items are
    joined; with adaptive execution the smaller side becomes a broadcast once
    its measured size is known.
    """
    stats = (events.groupBy("movie_id")
             .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("total_reviews"))
             .where(F.col("total_reviews") > min_reviews))
    tagged = (items.where(F.array_contains(split_literal("genres", "|"), tag))
              .select("movie_id", "title"))
    return (tagged.join(stats, "movie_id")
            .select("movie_id", "title", "avg_rating", "total_reviews")
            .orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc()))


def top_rated_movies_by_genre(spark: SparkSession, data_dir: str, genre: str = "Adventure",
                              min_reviews: int = 300) -> DataFrame:
    """Movies of one genre ranked by mean rating, for movies with more than
    ``min_reviews`` rating events."""
    return top_rated_by_tag(read_table(spark, data_dir, "movies"), _events(spark, data_dir),
                            genre, min_reviews)


def write_top_rated_movies(spark: SparkSession, data_dir: str, out_dir: str,
                           genre: str = "Adventure", min_reviews: int = 300) -> DataFrame:
    """Run the ranking and write it, in order, as tab-separated text lines."""
    df = top_rated_movies_by_genre(spark, data_dir, genre, min_reviews)
    text_sink(df, out_dir)
    return df


TOP_RATED_MOVIES_BY_GENRE_SQL = f"""
WITH {EVENTS_CTE},
s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS total_reviews
      FROM ev GROUP BY movie_id HAVING count(*) > 300)
SELECT m.movie_id, m.title, s.avg_rating, s.total_reviews
FROM movies m JOIN s USING (movie_id)
WHERE list_contains(string_split(m.genres, '|'), 'Adventure')
ORDER BY s.avg_rating DESC, m.movie_id
"""


# ---------------------------------------------------------------- current ratings


def latest_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, movie): the latest ``rated_at``, ties to the
    greater ``rating_id``."""
    ev = _events(spark, data_dir).select("user_id", "movie_id", "rating", "rated_at", "rating_id")
    return latest_per_key(ev, ["user_id", "movie_id"], ["rated_at", "rating_id"])


def merge_rating_batch(spark: SparkSession, table_dir: str, batch: DataFrame, version: int) -> str:
    """Upsert one batch of rating rows into the current-ratings table folder."""
    ev = rating_events(batch).select("user_id", "movie_id", "rating", "rated_at", "rating_id")
    return upsert_into_folder(spark, table_dir, ev, ["user_id", "movie_id"],
                              ["rated_at", "rating_id"], version)


LATEST_USER_RATINGS_SQL = f"""
WITH {EVENTS_CTE}
SELECT user_id, movie_id, rating, rated_at, rating_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating_id DESC) AS rn FROM ev)
WHERE rn = 1
"""


# ---------------------------------------------------------------- yearly share of top movies


def top_movie_share_by_year(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """Per year, the share of events that go to the year's ``top_n`` most-rated
    movies (tied ranks averaged)."""
    counts = (_events(spark, data_dir)
              .groupBy(F.year("rated_at").alias("year"), "movie_id")
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = rank_average(counts, ["year"], "n", descending=True, out="avg_rank")
    return (ranked.groupBy("year")
            .agg(F.sum("n").alias("events"),
                 F.sum(F.when(F.col("avg_rank") <= top_n, F.col("n")).otherwise(0)).alias("top_events"))
            .select(F.col("year").cast("int"), "events", "top_events",
                    (F.col("top_events") / F.col("events")).alias("share")))


TOP_MOVIE_SHARE_BY_YEAR_SQL = f"""
WITH {EVENTS_CTE},
c AS (SELECT year(rated_at) AS y, movie_id, count(*) AS n FROM ev GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY y ORDER BY n DESC)
               + (count(*) OVER (PARTITION BY y, n) - 1) / 2.0 AS ar FROM c)
SELECT CAST(y AS INTEGER) AS year, sum(n)::BIGINT AS events,
       sum(CASE WHEN ar <= 100 THEN n ELSE 0 END)::BIGINT AS top_events,
       sum(CASE WHEN ar <= 100 THEN n ELSE 0 END) / sum(n) AS share
FROM r GROUP BY y
"""


# ---------------------------------------------------------------- catalogue


def movie_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of movies listing each genre."""
    movies = read_table(spark, data_dir, "movies")
    return (movies.select(F.explode(genre_list()).alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("movies")))


MOVIE_GENRE_COUNTS_SQL = """
SELECT g AS genre, count(DISTINCT movie_id) AS movies
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies)
GROUP BY g
"""


_TITLE_YEAR = r"^(?s)(.*) \((\d{4})\)$"


def movie_title_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year taken from a trailing ' (yyyy)' of the trimmed title, and
    the title without it."""
    movies = read_table(spark, data_dir, "movies")
    t = F.regexp_replace("title", r"^\s+|\s+$", "")
    has_year = t.rlike(_TITLE_YEAR)
    return movies.select(
        "movie_id",
        F.when(has_year, F.regexp_extract(t, _TITLE_YEAR, 1)).otherwise(t).alias("name"),
        F.when(has_year, F.regexp_extract(t, _TITLE_YEAR, 2).cast("int")).alias("year"))


MOVIE_TITLE_YEARS_SQL = r"""
WITH t AS (SELECT movie_id, regexp_replace(title, '^\s+|\s+$', '', 'g') AS t FROM movies)
SELECT movie_id,
       CASE WHEN regexp_matches(t, '^(?s)(.*) \((\d{4})\)$')
            THEN regexp_extract(t, '^(?s)(.*) \((\d{4})\)$', 1) ELSE t END AS name,
       CASE WHEN regexp_matches(t, '^(?s)(.*) \((\d{4})\)$')
            THEN CAST(regexp_extract(t, '^(?s)(.*) \((\d{4})\)$', 2) AS INTEGER) END AS year
FROM t
"""


def genre_year_pivot(spark: SparkSession, data_dir: str, years: list[int] = YEARS) -> DataFrame:
    """Rating events per genre (rows) and year (columns ``y<year>``), 0 when none.

    Events are first reduced to counts per (movie, year), so the join with the
    catalogue and the genre explode touch one row per movie-year, not per event.
    """
    per_movie = (_events(spark, data_dir)
                 .groupBy("movie_id", F.year("rated_at").alias("year"))
                 .agg(F.count(F.lit(1)).alias("n")))
    movies = read_table(spark, data_dir, "movies").select("movie_id", genre_list().alias("g"))
    exploded = per_movie.join(movies, "movie_id").select(F.explode("g").alias("genre"), "year", "n")
    return (exploded.groupBy("genre").pivot("year", years).agg(F.sum("n"))
            .select("genre", *[F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(f"y{y}")
                               for y in years]))


GENRE_YEAR_PIVOT_SQL = f"""
WITH {EVENTS_CTE},
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
x AS (SELECT g.genre, year(ev.rated_at) AS y FROM ev JOIN g USING (movie_id))
SELECT genre,
  {", ".join(f"count(*) FILTER (WHERE y = {y})::BIGINT AS y{y}" for y in YEARS)}
FROM x GROUP BY genre
"""


# ---------------------------------------------------------------- distributions

REVIEW_BINS = [(1, 3), (3, 5), (5, 10), (10, 100), (100, 300)]


def review_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per review-count bin [1,3) [3,5) [5,10) [10,100) [100,300];
    all bins present."""
    per_movie = _events(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    last = len(REVIEW_BINS) - 1
    bin_low = None
    for i, (lo, hi) in enumerate(REVIEW_BINS):
        cond = (F.col("n") >= lo) & ((F.col("n") <= hi) if i == last else (F.col("n") < hi))
        bin_low = F.when(cond, F.lit(lo)) if bin_low is None else bin_low.when(cond, F.lit(lo))
    counts = (per_movie.select(bin_low.alias("bin_low")).where(F.col("bin_low").isNotNull())
              .groupBy("bin_low").agg(F.count(F.lit(1)).alias("movies")))
    bins = spark.createDataFrame(REVIEW_BINS, "bin_low int, bin_high int")
    return (F.broadcast(bins).join(counts, "bin_low", "left")
            .select("bin_low", "bin_high", F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies")))


REVIEW_COUNT_HISTOGRAM_SQL = f"""
WITH {EVENTS_CTE},
c AS (SELECT movie_id, count(*) AS n FROM ev GROUP BY movie_id),
b(bin_low, bin_high) AS (VALUES (1, 3), (3, 5), (5, 10), (10, 100), (100, 300))
SELECT b.bin_low, b.bin_high,
       (SELECT count(*) FROM c WHERE c.n >= b.bin_low
          AND (c.n < b.bin_high OR (b.bin_high = 300 AND c.n = 300)))::BIGINT AS movies
FROM b
"""


def rating_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per rating value and each value's percentage of all events."""
    counts = _events(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("rating", "n", (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct")))


RATING_VALUE_SHARE_SQL = f"""
WITH {EVENTS_CTE}
SELECT rating, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM ev GROUP BY rating
"""


def user_activity_distribution(spark: SparkSession, data_dir: str, cap: int = 50) -> DataFrame:
    """Users per number of events, counts at or above ``cap`` merged into ``cap``."""
    per_user = _events(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.select(F.least(F.col("n"), F.lit(cap)).cast("int").alias("ratings_per_user"))
            .groupBy("ratings_per_user").agg(F.count(F.lit(1)).alias("users")))


USER_ACTIVITY_DISTRIBUTION_SQL = f"""
WITH {EVENTS_CTE},
u AS (SELECT user_id, least(count(*), 50) AS c FROM ev GROUP BY user_id)
SELECT CAST(c AS INTEGER) AS ratings_per_user, count(*) AS users FROM u GROUP BY c
"""


def active_rating_filter(spark: SparkSession, data_dir: str, min_user: int = 15,
                         min_movie: int = 15) -> DataFrame:
    """Events whose user and movie each have more than the minimum number of
    events in the whole input (counts taken once, before filtering)."""
    ev = _events(spark, data_dir).select("rating_id", "user_id", "movie_id", "rating", "rated_at")
    users = (ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > min_user).select("user_id"))
    movies = (ev.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > min_movie).select("movie_id"))
    return (ev.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi")
            .select("rating_id", "user_id", "movie_id", "rating", "rated_at"))


ACTIVE_RATING_FILTER_SQL = f"""
WITH {EVENTS_CTE}
SELECT rating_id, user_id, movie_id, rating, rated_at FROM ev
WHERE user_id IN (SELECT user_id FROM ev GROUP BY user_id HAVING count(*) > 15)
  AND movie_id IN (SELECT movie_id FROM ev GROUP BY movie_id HAVING count(*) > 15)
"""


# ---------------------------------------------------------------- sampling and splits


def user_sample_ratings(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                        seed: int = SEED) -> DataFrame:
    """Every event of a seeded ~``fraction`` sample of users (hash of user id:
    independent of partitioning; no join needed)."""
    ev = _events(spark, data_dir)
    return (ev.where(seeded_uniform(seed, "user_id") < fraction)
            .select("rating_id", "user_id", "movie_id", "rating"))


def split_parts(df: DataFrame, key: str, weights: list[tuple[str, float]], seed: int = SEED,
                out: str = "part"):
    """Assign each row to one named part by cumulative thresholds on a seeded
    hash of ``key``."""
    u = seeded_uniform(seed, key)
    total = sum(w for _, w in weights)
    expr, acc = None, 0.0
    for name, w in weights[:-1]:
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    last = F.lit(weights[-1][0])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


RATING_PARTS = [("train", 3.0), ("validation", 1.0), ("test", 1.0)]


def rating_splits(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Each event in exactly one of train, validation and test, ratio 3:1:1."""
    return split_parts(_events(spark, data_dir), "rating_id", RATING_PARTS, seed).select("rating_id", "part")


# ---------------------------------------------------------------- search


def movie_search(spark: SparkSession, data_dir: str, genre: str = "Comedy", keyword: str = "ma",
                 start: int = 20, limit: int = 10) -> DataFrame:
    """Search-form query: genre match and a case-insensitive literal keyword in
    the title or the id's text; sorted by title (case-insensitive) then id;
    rows start+1 .. start+limit with their position and the total match count."""
    movies = read_table(spark, data_dir, "movies")
    kw = F.lit(keyword.lower())
    genres_lower = F.transform(split_literal("genres", "|"), lambda g: F.lower(g))
    matches = movies.where(
        F.array_contains(genres_lower, genre.lower())
        & (F.contains(F.lower("title"), kw) | F.contains(F.col("movie_id").cast("string"), kw)))
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    rows = page(matches, [F.lower("title").asc(), F.col("movie_id").asc()], start, limit)
    # ``total`` is a single-row aggregate: the join adds one column to at most
    # ``limit`` rows.
    return (rows.crossJoin(F.broadcast(total))
            .select("position", "movie_id", "title", "genres", "total"))


MOVIE_SEARCH_SQL = """
WITH m AS (
  SELECT * FROM movies
  WHERE list_contains(list_transform(string_split(genres, '|'), lambda x: lower(x)), 'comedy')
    AND (contains(lower(title), 'ma') OR contains(CAST(movie_id AS VARCHAR), 'ma'))),
r AS (SELECT row_number() OVER (ORDER BY lower(title), movie_id) AS position, movie_id, title,
             genres, count(*) OVER () AS total FROM m)
SELECT position, movie_id, title, genres, total FROM r WHERE position > 20 AND position <= 30
"""

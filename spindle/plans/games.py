"""Game-results jobs: per-team rows, point-in-time poll ranks, prior-game
means, matchup differences, flipped training pairs, a cross-validated ridge
win model with its penalty path, season ranks, a Gaussian GLM of scores,
season-mean imputation and location dummies.

A *game* is one distinct row of ``game_results``. Time is (season, day_num);
every feature of a game uses only information from strictly earlier days.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.columns import safe_divide, seeded_uniform
from spindle.models.ridge import cv_ridge_logistic, one_se_choice
from spindle.operators.ranking import rank_average
from spindle.operators.timeseries import expanding_prior_means, join_asof
from spindle.session import cached, scratch_path
from spindle.sources.files import csv_sink
from spindle.sources.tables import BOX_STATS, read_table

SEED = 42
SYSTEMS = ["KRV", "DLM", "ZTA", "BRX"]
GAME_KEY = ["season", "day_num", "w_team_id", "l_team_id"]
PRIOR_STATS = ["score", "opp_score"] + BOX_STATS
DIFF_STATS = ["score", "fgm", "fga", "fgm3", "ftm", "fta", "ast", "tov"]
DAYS = list(range(0, 155))
LAMBDAS = [1e-4, 1e-3, 1e-2, 3e-2, 1e-1, 1.0]


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_results").distinct()


GAMES_CTE = "games AS (SELECT DISTINCT * FROM game_results)"


# ---------------------------------------------------------------- team rows


def stack_roles(games: DataFrame) -> DataFrame:
    """One row per participating team: the winner's and the loser's column
    groups become rows (win flag, score, opponent score, box statistics)."""
    def side(me: str, other: str, won: bool):
        return F.struct(F.col(f"{me}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("opponent_id"),
                        F.lit(won).alias("win"), F.col(f"{me}_score").alias("score"),
                        F.col(f"{other}_score").alias("opp_score"),
                        *[F.col(f"{me}_{s}").alias(s) for s in BOX_STATS])
    return games.select("season", "day_num", F.inline(F.array(side("w", "l", True), side("l", "w", False))))


def team_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_roles(_games(spark, data_dir))


TEAM_ROWS_CTE = GAMES_CTE + """,
rows AS (
  SELECT season, day_num, w_team_id AS team_id, l_team_id AS opponent_id, true AS win, w_score AS score,
         l_score AS opp_score, """ + ", ".join(f"w_{s} AS {s}" for s in BOX_STATS) + """ FROM games
  UNION ALL
  SELECT season, day_num, l_team_id, w_team_id, false, l_score, w_score, """ + ", ".join(
    f"l_{s}" for s in BOX_STATS) + " FROM games)"

TEAM_GAME_ROWS_SQL = f"WITH {TEAM_ROWS_CTE} SELECT * FROM rows"


# ---------------------------------------------------------------- poll ranks as of each game


def clean_rankings(rankings: DataFrame, systems: list[str] = SYSTEMS) -> DataFrame:
    """Non-NULL ranks of the chosen systems, one per (season, day, system,
    team), the smallest when rows disagree."""
    return (rankings.where(F.col("ordinal_rank").isNotNull() & F.col("system_name").isin(systems))
            .groupBy("season", "ranking_day_num", "system_name", "team_id")
            .agg(F.min("ordinal_rank").alias("ordinal_rank")))


def ranks_as_of(games: DataFrame, rankings: DataFrame, systems: list[str] = SYSTEMS) -> DataFrame:
    """Per game and system, each side's latest rank published at least one day
    before the game (valid from the day after publication)."""
    sides = games.select(*GAME_KEY, F.inline(F.array(
        F.struct(F.lit("w").alias("side"), F.col("w_team_id").alias("team_id")),
        F.struct(F.lit("l").alias("side"), F.col("l_team_id").alias("team_id")))))
    # A column for each system, so that a game is sent once for each side and not once more for each system.
    r = clean_rankings(rankings, systems).select("season", "team_id", "ranking_day_num", *[
        F.when(F.col("system_name") == s, F.col("ordinal_rank")).alias(f"_{i}") for i, s in enumerate(systems)])
    joined = join_asof(sides, r, ["season", "team_id"], "day_num", "ranking_day_num",
                       [f"_{i}" for i in range(len(systems))], [f"rank_{i}" for i in range(len(systems))], delay=1)
    rank = lambda side, i: F.max(F.when(F.col("side") == side, F.col(f"rank_{i}")))
    ranks = F.array(*[F.struct(F.lit(s), rank("w", i), rank("l", i)) for i, s in enumerate(systems)])
    return (joined.groupBy(*GAME_KEY).agg(ranks.cast("array<struct<system_name: string, w_rank: int, l_rank: int>>").alias("_ranks"))
            .select(*GAME_KEY, F.inline("_ranks")))


def ranking_as_of_game(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _games(spark, data_dir).select(*GAME_KEY).distinct()
    r = read_table(spark, data_dir, "team_rankings")
    return ranks_as_of(g, r).select(*GAME_KEY, "system_name", "w_rank", "l_rank")


RANKS_CTE = GAMES_CTE + """,
r AS (SELECT season, ranking_day_num, system_name, team_id, min(ordinal_rank) AS ordinal_rank
      FROM team_rankings WHERE ordinal_rank IS NOT NULL AND system_name IN ('KRV', 'DLM', 'ZTA', 'BRX')
      GROUP BY 1, 2, 3, 4),
gs AS (SELECT DISTINCT season, day_num, w_team_id, l_team_id, s AS system_name
       FROM games, (SELECT unnest(['KRV', 'DLM', 'ZTA', 'BRX']) AS s)),
ra AS (
  SELECT gs.season, gs.day_num, gs.w_team_id, gs.l_team_id, gs.system_name,
    (SELECT r.ordinal_rank FROM r WHERE r.season = gs.season AND r.team_id = gs.w_team_id
       AND r.system_name = gs.system_name AND r.ranking_day_num <= gs.day_num - 1
     ORDER BY r.ranking_day_num DESC LIMIT 1)::INTEGER AS w_rank,
    (SELECT r.ordinal_rank FROM r WHERE r.season = gs.season AND r.team_id = gs.l_team_id
       AND r.system_name = gs.system_name AND r.ranking_day_num <= gs.day_num - 1
     ORDER BY r.ranking_day_num DESC LIMIT 1)::INTEGER AS l_rank
  FROM gs)"""

RANKING_AS_OF_GAME_SQL = f"WITH {RANKS_CTE} SELECT * FROM ra"


def rating_system_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rating system: the games in which it ranked both teams, and how often the better-ranked team won."""
    games = _games(spark, data_dir).groupBy(*GAME_KEY).agg(F.count("*").alias("_games"))  # a pair may meet twice on one day
    total = games.agg(F.sum("_games")).first()[0] or 0
    rankings = read_table(spark, data_dir, "team_rankings").where(F.col("ordinal_rank").isNotNull())
    systems = [row[0] for row in rankings.select("system_name").distinct().collect()]  # a few codes
    w, l = F.col("w_rank"), F.col("l_rank")
    counts = (ranks_as_of(games, rankings, systems).join(games, GAME_KEY).groupBy("system_name").agg(
        F.sum(F.when(w.isNotNull() & l.isNotNull(), F.col("_games")).otherwise(0)).alias("ranked"),
        F.sum(F.when(w != l, F.col("_games")).otherwise(0)).alias("decided"),
        F.sum(F.when(w < l, F.col("_games")).otherwise(0)).alias("right")))
    found = rankings.select("system_name").distinct().join(counts, "system_name", "left").fillna(0, ["ranked", "decided", "right"])
    return found.select("system_name", "ranked", "decided", "right",
                        safe_divide(F.col("ranked"), F.lit(total)).alias("coverage"),
                        safe_divide(F.col("right"), F.col("decided")).alias("accuracy"))


RATING_SYSTEM_ACCURACY_SQL = f"""
WITH {GAMES_CTE},
r AS (SELECT season, ranking_day_num, system_name, team_id, min(ordinal_rank) AS ordinal_rank
      FROM team_rankings WHERE ordinal_rank IS NOT NULL GROUP BY 1, 2, 3, 4),
g AS (SELECT row_number() OVER () AS game, season, day_num, w_team_id, l_team_id FROM games),
s AS (SELECT DISTINCT system_name FROM r),
sides AS (
  SELECT game, system_name, max(CASE WHEN won THEN ordinal_rank END) AS w, max(CASE WHEN NOT won THEN ordinal_rank END) AS l
  FROM (SELECT t.game, t.won, s.system_name, r.ordinal_rank
        FROM (SELECT game, season, day_num - 1 AS day_num, w_team_id AS team_id, true AS won FROM g
              UNION ALL SELECT game, season, day_num - 1, l_team_id, false FROM g) t CROSS JOIN s
        ASOF JOIN r ON r.season = t.season AND r.team_id = t.team_id AND r.system_name = s.system_name
                   AND t.day_num >= r.ranking_day_num)
  GROUP BY 1, 2),
c AS (SELECT system_name, count(*) FILTER (w IS NOT NULL AND l IS NOT NULL) AS ranked, count(*) FILTER (w <> l) AS decided,
             count(*) FILTER (w < l) AS right_ FROM sides GROUP BY 1)
SELECT system_name, coalesce(ranked, 0) AS ranked, coalesce(decided, 0) AS decided, coalesce(right_, 0) AS right,
       ranked / nullif((SELECT count(*) FROM g), 0) AS coverage, right_ / nullif(decided, 0) AS accuracy
FROM s LEFT JOIN c USING (system_name)
"""


# ---------------------------------------------------------------- prior means


def prior_means(rows: DataFrame) -> DataFrame:
    return expanding_prior_means(rows, ["season", "team_id"], "day_num", PRIOR_STATS, DAYS)


def team_prior_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every team, season and day 0..154, the mean of each statistic over
    its strictly earlier games that season."""
    return prior_means(team_game_rows(spark, data_dir)).select(
        "season", "team_id", "day_num", "n_prior", *[f"mean_{s}" for s in PRIOR_STATS])


TEAM_PRIOR_MEANS_SQL = f"""
WITH {TEAM_ROWS_CTE},
keys AS (SELECT DISTINCT season, team_id FROM rows),
grid AS (SELECT season, team_id, range AS day_num FROM keys, range(0, 155)),
d AS (SELECT season, team_id, day_num, count(*) AS n,
      {", ".join(f"sum({s}) AS s_{s}, count({s}) AS c_{s}" for s in PRIOR_STATS)}
      FROM rows GROUP BY 1, 2, 3),
j AS (SELECT grid.season, grid.team_id, grid.day_num, d.* EXCLUDE (season, team_id, day_num)
      FROM grid LEFT JOIN d USING (season, team_id, day_num))
SELECT season, team_id, CAST(day_num AS INTEGER) AS day_num,
  coalesce(sum(n) OVER w, 0)::BIGINT AS n_prior,
  {", ".join(f"sum(s_{s}) OVER w / sum(c_{s}) OVER w AS mean_{s}" for s in PRIOR_STATS)}
FROM j WINDOW w AS (PARTITION BY season, team_id ORDER BY day_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


# ---------------------------------------------------------------- matchup features


def matchup_rows(games: DataFrame, rankings: DataFrame) -> DataFrame:
    """Per game: winner minus loser prior means, loser minus winner ranks.
    Rows with any NULL difference are kept here (see matchup_differences)."""
    rows = stack_roles(games)
    pm = prior_means(rows).where(F.col("n_now") > 0)  # the other days have no game to join
    keys = games.select(*GAME_KEY).distinct()
    w = pm.select("season", "day_num", F.col("team_id").alias("w_team_id"),
                  *[F.col(f"mean_{s}").alias(f"w_{s}") for s in DIFF_STATS])
    lo = pm.select("season", "day_num", F.col("team_id").alias("l_team_id"),
                   *[F.col(f"mean_{s}").alias(f"l_{s}") for s in DIFF_STATS])
    ranks = ranks_as_of(keys, rankings)
    rk = ranks.groupBy(*GAME_KEY).agg(*[
        F.max(F.when(F.col("system_name") == s, F.col("l_rank") - F.col("w_rank"))).alias(s) for s in SYSTEMS])
    j = keys.join(w, ["season", "day_num", "w_team_id"], "left").join(lo, ["season", "day_num", "l_team_id"], "left") \
        .join(rk, GAME_KEY, "left")
    return j.select(*GAME_KEY, *[(F.col(f"w_{s}") - F.col(f"l_{s}")).alias(f"d_{s}") for s in DIFF_STATS],
                    *[F.col(s).cast("int").alias(f"r_{s.lower()}") for s in SYSTEMS])


FEATURES = [f"d_{s}" for s in DIFF_STATS] + [f"r_{s.lower()}" for s in SYSTEMS]


def matchup_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _games(spark, data_dir)
    m = matchup_rows(g, read_table(spark, data_dir, "team_rankings")).dropna(subset=FEATURES)
    return m.withColumn("label", F.lit(1))


MATCHUP_DIFFERENCES_SQL = f"""
WITH {RANKS_CTE},
rows AS (
  SELECT season, day_num, w_team_id AS team_id, w_score AS score, l_score AS opp_score, """ + ", ".join(
    f"w_{s} AS {s}" for s in BOX_STATS) + """ FROM games
  UNION ALL
  SELECT season, day_num, l_team_id, l_score, w_score, """ + ", ".join(f"l_{s}" for s in BOX_STATS) + f""" FROM games),
pm AS (
  SELECT g.season, g.day_num, g.team_id, {", ".join(f"(SELECT avg(r.{s}) FROM rows r WHERE r.season = g.season AND r.team_id = g.team_id AND r.day_num < g.day_num) AS m_{s}" for s in DIFF_STATS)}
  FROM (SELECT DISTINCT season, day_num, team_id FROM rows) g),
k AS (SELECT DISTINCT season, day_num, w_team_id, l_team_id FROM games),
rk AS (SELECT season, day_num, w_team_id, l_team_id,
       {", ".join(f"max(CASE WHEN system_name = '{s}' THEN l_rank - w_rank END)::INTEGER AS r_{s.lower()}" for s in SYSTEMS)}
       FROM ra GROUP BY 1, 2, 3, 4),
x AS (SELECT k.season, k.day_num, k.w_team_id, k.l_team_id, {", ".join(f"w.m_{s} - l.m_{s} AS d_{s}" for s in DIFF_STATS)},
       {", ".join(f"rk.r_{s.lower()}" for s in SYSTEMS)}
      FROM k JOIN pm w ON w.season = k.season AND w.day_num = k.day_num AND w.team_id = k.w_team_id
      JOIN pm l ON l.season = k.season AND l.day_num = k.day_num AND l.team_id = k.l_team_id
      LEFT JOIN rk ON rk.season = k.season AND rk.day_num = k.day_num AND rk.w_team_id = k.w_team_id
        AND rk.l_team_id = k.l_team_id)
SELECT *, 1 AS label FROM x WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}
"""


def flip_pairs(m: DataFrame, seed: int = SEED) -> DataFrame:
    """Flip about half of the winner-first rows (seeded hash of the game key):
    swap teams, negate every difference and set label 0."""
    flip = seeded_uniform(seed, *GAME_KEY) < 0.5
    sign = F.when(flip, F.lit(-1)).otherwise(F.lit(1))
    return m.select("season", "day_num",
                    F.when(flip, F.col("l_team_id")).otherwise(F.col("w_team_id")).alias("team_a"),
                    F.when(flip, F.col("w_team_id")).otherwise(F.col("l_team_id")).alias("team_b"),
                    *[(F.col(c) * sign).cast(m.schema[c].dataType).alias(c) for c in FEATURES],
                    F.when(flip, F.lit(0)).otherwise(F.lit(1)).alias("label"))


def symmetric_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flip_pairs(matchup_differences(spark, data_dir))


def write_training_pairs(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole feature job: as-of ranks, stacked box scores, prior means,
    matchup differences and flipped pairs, written as CSV with a header."""
    df = symmetric_training_pairs(spark, data_dir)
    csv_sink(df, out_dir)
    return df


def game_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flipped training pairs produced by the whole feature job."""
    return symmetric_training_pairs(spark, data_dir)


# ---------------------------------------------------------------- ridge win model


def _win_pipeline() -> tuple[Pipeline, LogisticRegression]:
    lr = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0, maxIter=30,
                            tol=1e-5)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            lr])
    return pipe, lr


def ridge_cv(spark: SparkSession, train: DataFrame, lambdas: list[float] = LAMBDAS, folds: int = 10):
    """10-fold CV log loss along the ridge path on standardised features, and
    the one-standard-error choice (the largest lambda whose mean loss is
    within one standard error of the best). Returns (path rows, chosen lambda)."""
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                      *[F.stddev_samp(c).alias(f"s_{c}") for c in FEATURES])
    z = train.crossJoin(F.broadcast(stats)).select(
        *[F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(0.0).alias(c)
          for c in FEATURES], "label",
        F.pmod(seeded_hash_fold(), F.lit(folds)).cast("int").alias("fold"))
    path = cv_ridge_logistic(spark, z, FEATURES, "label", "fold", folds, lambdas)
    best, chosen = one_se_choice(path)
    rows = [(float(lam), float(m), float(se), i == best, i == chosen) for i, (lam, m, se) in enumerate(path)]
    return rows, lambdas[chosen]


def seeded_hash_fold():
    return F.xxhash64(F.lit(SEED), *[F.col(c) for c in ["season", "day_num", "team_a", "team_b"]])


def _past_pairs(spark: SparkSession, data_dir: str, last_season: int) -> DataFrame:
    return cached(spark, symmetric_training_pairs(spark, data_dir).where(F.col("season") < last_season))


def ridge_lambda_path(spark: SparkSession, data_dir: str, last_season: int = 2024) -> DataFrame:
    """Cross-validated log loss along the ridge path with the best and the
    one-standard-error choices flagged."""
    rows, _ = ridge_cv(spark, _past_pairs(spark, data_dir, last_season))
    return spark.createDataFrame(rows, "lambda double, mean_log_loss double, std_error double, "
                                       "best boolean, chosen boolean")


def tourney_win_probability(spark: SparkSession, data_dir: str, last_season: int = 2024,
                            first_tourney_day: int = 134, model_dir: str | None = None) -> DataFrame:
    """Ridge logistic model on past seasons' flipped pairs, lambda by 10-fold CV
    and the one-standard-error rule; the fitted encoder and model are saved and
    reloaded, then scored on the last season's tournament games oriented as
    lower id versus higher id. Incomplete games get the training label mean."""
    train = _past_pairs(spark, data_dir, last_season)
    _, lam = ridge_cv(spark, train)
    pipe, lr = _win_pipeline()
    lr.setRegParam(lam)
    fitted = pipe.fit(train.withColumn("label", F.col("label").cast("double")))
    path = model_dir or scratch_path(spark, "win-model")
    fitted.write().overwrite().save(path)
    model = PipelineModel.load(path)
    mean_label = train.agg(F.avg("label").alias("m"))
    season = _games(spark, data_dir).where(F.col("season") == last_season)
    m = matchup_rows(season, read_table(spark, data_dir, "team_rankings")).where(F.col("day_num") >= first_tourney_day)
    low_wins = F.col("w_team_id") < F.col("l_team_id")
    sign = F.when(low_wins, F.lit(1)).otherwise(F.lit(-1))
    oriented = m.select(
        F.concat_ws("_", F.col("season"), F.least("w_team_id", "l_team_id"), F.greatest("w_team_id", "l_team_id")).alias("id"),
        *[(F.col(c) * sign).cast("double").alias(c) for c in FEATURES])
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(oriented.where(complete)).select("id", vector_to_array("probability")[1].alias("prob"))
    fallback = oriented.where(~complete).crossJoin(F.broadcast(mean_label)).select("id", F.col("m").alias("prob"))
    return scored.unionByName(fallback).groupBy("id").agg(F.avg("prob").alias("prob"))


def write_win_probabilities(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    df = tourney_win_probability(spark, data_dir, model_dir=f"{out_dir.rstrip('/')}/model")
    csv_sink(df, f"{out_dir.rstrip('/')}/predictions")
    return df


# ---------------------------------------------------------------- season views


def team_season_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams ranked within each season by winning percentage, ties averaged."""
    rows = team_game_rows(spark, data_dir)
    per = rows.groupBy("season", "team_id").agg(F.count(F.lit(1)).alias("games"),
                                                 F.count(F.when(F.col("win"), 1)).alias("wins"))
    per = per.withColumn("win_pct", F.col("wins") / F.col("games"))
    return rank_average(per, ["season"], "win_pct", descending=True, out="rank").select(
        "season", "team_id", "games", "wins", "win_pct", "rank")


TEAM_SEASON_RANKS_SQL = f"""
WITH {TEAM_ROWS_CTE},
p AS (SELECT season, team_id, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
             count(*) FILTER (WHERE win) / count(*) AS win_pct FROM rows GROUP BY 1, 2)
SELECT season, team_id, games, wins, win_pct,
       rank() OVER (PARTITION BY season ORDER BY win_pct DESC)
       + (count(*) OVER (PARTITION BY season, win_pct) - 1) / 2.0 AS rank
FROM p
"""


def game_score_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian GLM (identity link) of score on fga, fga3 and fta with
    coefficients and standard errors."""
    rows = team_game_rows(spark, data_dir).dropna(subset=["score", "fga", "fga3", "fta"])
    x = ["fga", "fga3", "fta"]
    data = VectorAssembler(inputCols=x, outputCol="features").transform(
        rows.select(*[F.col(c).cast("double") for c in ["score"] + x]))
    glm = GeneralizedLinearRegression(family="gaussian", link="identity", labelCol="score",
                                      featuresCol="features", fitIntercept=True, solver="irls")
    model = glm.fit(data)
    se = model.summary.coefficientStandardErrors
    out = [("intercept", float(model.intercept), float(se[-1]))]
    out += [(name, float(model.coefficients[i]), float(se[i])) for i, name in enumerate(x)]
    return spark.createDataFrame(out, "term string, coefficient double, std_error double")


def box_score_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL box statistics filled with the season mean of that statistic."""
    rows = team_game_rows(spark, data_dir)
    means = rows.groupBy("season").agg(*[F.avg(s).alias(f"_m_{s}") for s in BOX_STATS])
    j = rows.join(means, "season", "left")
    filled = F.lit(False)
    for s in BOX_STATS:
        filled = filled | (F.col(s).isNull() & F.col(f"_m_{s}").isNotNull())
    return j.select("season", "day_num", "team_id", "opponent_id",
                    *[F.coalesce(F.col(s).cast("double"), F.col(f"_m_{s}")).alias(s) for s in ["fgm", "fga", "ast"]],
                    filled.alias("imputed"))


BOX_SCORE_IMPUTE_SQL = f"""
WITH {TEAM_ROWS_CTE},
m AS (SELECT season, {", ".join(f"avg({s}) AS m_{s}" for s in BOX_STATS)} FROM rows GROUP BY season)
SELECT season, day_num, team_id, opponent_id, coalesce(fgm, m_fgm) AS fgm, coalesce(fga, m_fga) AS fga,
       coalesce(ast, m_ast) AS ast, ({" OR ".join(f"({s} IS NULL AND m_{s} IS NOT NULL)" for s in BOX_STATS)}) AS imputed
FROM rows LEFT JOIN m USING (season)
"""


def dummy_encode(df: DataFrame, col: str, levels: list[str], drop_first: bool = True,
                 prefix: str | None = None) -> DataFrame:
    """0/1 indicator columns for the given levels (first dropped by default)."""
    p = prefix or col
    use = levels[1:] if drop_first else levels
    return df.select("*", *[(F.col(col) == lv).cast("int").alias(f"{p}_{lv.lower()}") for lv in use])


def dummy_decode(cols: list[str]):
    """Zero-based level index from indicator columns (0 when all are 0)."""
    return F.array_position(F.array(*[F.col(c) == 1 for c in cols]), True).cast("int")


def winner_location_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of the winner's location with levels learnt from the data
    (sorted, first dropped), and their decoding to a level index."""
    g = _games(spark, data_dir)
    levels = sorted(r[0] for r in g.select("w_loc").distinct().where(F.col("w_loc").isNotNull()).collect())
    enc = dummy_encode(g, "w_loc", levels, prefix="loc")
    cols = [f"loc_{lv.lower()}" for lv in levels[1:]]
    return enc.select(*GAME_KEY, *cols, dummy_decode(cols).alias("level_index"))


WINNER_LOCATION_DUMMIES_SQL = f"""
WITH {GAMES_CTE}
SELECT season, day_num, w_team_id, l_team_id, (w_loc = 'H')::INTEGER AS loc_h, (w_loc = 'N')::INTEGER AS loc_n,
       CASE WHEN w_loc = 'H' THEN 1 WHEN w_loc = 'N' THEN 2 ELSE 0 END AS level_index
FROM games
"""

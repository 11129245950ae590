"""Post (tweet) text jobs: token and tag counts, users of top hashtags, text
normalisation, bag of words, TF-IDF and lenient timestamp parsing.

A *post* is one distinct ``tweet_id``; repeated rows are copies. Jobs that
read text ignore posts whose text is NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.functions.text import (TERM_PATTERN, normalize_text, post_tokens,
                                    trim_whitespace)
from spindle.operators.ranking import top_k
from spindle.session import scratch_path
from spindle.sources.files import (csv_sink, json_scan, json_sink, partitioned_sink, read_lines, read_lossless_csv,
                                   write_lines, write_lossless_csv)
from spindle.sources.tables import SCHEMAS, read_table


def distinct_posts(tweets: DataFrame) -> DataFrame:
    """One row per tweet_id; rows that share one are copies."""
    return tweets.dropDuplicates(["tweet_id"])


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_posts(read_table(spark, data_dir, "tweets"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).where(F.col("text").isNotNull())


POSTS_CTE = """
posts AS (
  SELECT tweet_id, user_id, tweet_time, text FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY user_id NULLS FIRST,
                                 tweet_time NULLS FIRST, text NULLS FIRST) AS rn_
    FROM tweets) WHERE rn_ = 1),
texts AS (SELECT * FROM posts WHERE text IS NOT NULL),
toks AS (
  SELECT tweet_id, user_id,
         unnest(string_split(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), ' ')) AS token
  FROM texts)
"""


def tag_kind(token: Column) -> Column:
    """'hashtag' or 'mention' for tokens of length 2 or more starting with # or @."""
    return (F.when((F.length(token) >= 2) & token.startswith("#"), F.lit("hashtag"))
            .when((F.length(token) >= 2) & token.startswith("@"), F.lit("mention")))


# ---------------------------------------------------------------- counts


def tag_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every hashtag and mention token (exact comparison)."""
    toks = texts.select(F.explode(post_tokens("text")).alias("token"))
    return (toks.select(tag_kind(F.col("token")).alias("kind"), "token")
            .where(F.col("kind").isNotNull())
            .groupBy("kind", "token").agg(F.count(F.lit(1)).alias("n")))


def hashtag_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag and mention counts over all posts, most frequent first."""
    return tag_counts(_texts(spark, data_dir)).orderBy(F.col("n").desc(), F.col("token").asc())


def write_hashtag_mention_counts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    df = hashtag_mention_counts(spark, data_dir)
    csv_sink(df, out_dir)
    return df


HASHTAG_MENTION_COUNTS_SQL = f"""
WITH {POSTS_CTE}
SELECT CASE WHEN token LIKE '#%' THEN 'hashtag' ELSE 'mention' END AS kind, token, count(*) AS n
FROM toks WHERE length(token) >= 2 AND (token LIKE '#%' OR token LIKE '@%')
GROUP BY 1, 2 ORDER BY n DESC, token
"""


def tweet_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token, empty tokens included."""
    toks = _texts(spark, data_dir).select(F.explode(post_tokens("text")).alias("token"))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


TWEET_TOKEN_COUNTS_SQL = f"""
WITH {POSTS_CTE}
SELECT token, count(*) AS n FROM toks GROUP BY token
"""


# ---------------------------------------------------------------- top hashtag users


def top_hashtags(texts: DataFrame, k: int) -> DataFrame:
    """The k most used hashtags (ties by token) with their 1-based rank."""
    tags = tag_counts(texts).where(F.col("kind") == "hashtag")
    best = top_k(tags, [F.col("n").desc(), F.col("token").asc()], k)
    w = Window.orderBy(F.col("n").desc(), F.col("token").asc())
    # ``best`` holds at most k rows, so this unpartitioned window is bounded.
    return best.select(F.col("token").alias("hashtag"), "n",
                       F.row_number().over(w).cast("int").alias("tag_rank"))


def top_hashtag_users(spark: SparkSession, data_dir: str, k: int = 40,
                      min_posts: int = 3) -> DataFrame:
    """For the k most used hashtags, users with more than ``min_posts`` posts
    holding the tag (a post counts once per tag)."""
    texts = _texts(spark, data_dir)
    top = top_hashtags(texts, k).select("hashtag", "tag_rank")
    post_tags = texts.select(
        "tweet_id", "user_id",
        F.explode(F.array_distinct(F.filter(post_tokens("text"),
                                            lambda t: (F.length(t) >= 2) & t.startswith("#"))))
        .alias("hashtag"))
    # ``top`` has at most k rows: a broadcast of bounded size.
    return (post_tags.join(F.broadcast(top), "hashtag")
            .groupBy("hashtag", "tag_rank", "user_id").agg(F.count(F.lit(1)).alias("n_posts"))
            .where(F.col("n_posts") > min_posts)
            .select("hashtag", "tag_rank", "user_id", "n_posts"))


def write_top_hashtag_users(spark: SparkSession, data_dir: str, out_dir: str, k: int = 40,
                            min_posts: int = 3, min_count: int = 100) -> DataFrame:
    """Write the hashtags used more than ``min_count`` times (with counts) and the
    user rows, one folder per hashtag."""
    texts = _texts(spark, data_dir)
    popular = (tag_counts(texts).where((F.col("kind") == "hashtag") & (F.col("n") > min_count))
               .select(F.col("token").alias("hashtag"), "n"))
    csv_sink(popular, f"{out_dir.rstrip('/')}/popular_hashtags")
    users = top_hashtag_users(spark, data_dir, k, min_posts)
    partitioned_sink(users, f"{out_dir.rstrip('/')}/users_by_hashtag", "hashtag")
    return users


TOP_HASHTAG_USERS_SQL = f"""
WITH {POSTS_CTE},
tags AS (SELECT token, count(*) AS n FROM toks WHERE length(token) >= 2 AND token LIKE '#%'
         GROUP BY token),
top AS (SELECT token AS hashtag, CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS tag_rank
        FROM tags ORDER BY n DESC, token LIMIT 40),
pt AS (SELECT DISTINCT tweet_id, user_id, token AS hashtag FROM toks
       WHERE length(token) >= 2 AND token LIKE '#%')
SELECT top.hashtag, top.tag_rank, pt.user_id, count(*) AS n_posts
FROM pt JOIN top USING (hashtag) GROUP BY 1, 2, 3 HAVING count(*) > 3
"""


# ---------------------------------------------------------------- normalisation


def tweet_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's text with non-word characters, lone characters and extra
    white space removed, lower-cased."""
    return _texts(spark, data_dir).select("tweet_id", normalize_text(F.col("text")).alias("clean_text"))


TWEET_TEXT_NORMALIZE_SQL = f"""
WITH {POSTS_CTE},
a AS (SELECT tweet_id, regexp_replace(text, '[^\\p{{L}}\\p{{N}}_]', ' ', 'g') AS t FROM texts),
b AS (SELECT tweet_id, array_to_string(list_filter(string_split(t, ' '), lambda w: length(w) != 1), ' ') AS t FROM a),
c AS (SELECT tweet_id, regexp_replace(t, '\\s+', ' ', 'g') AS t FROM b),
d AS (SELECT tweet_id, regexp_replace(t, '^b ', '') AS t FROM c)
SELECT tweet_id, trim(lower(t)) AS clean_text FROM d
"""


# ---------------------------------------------------------------- bag of words and TF-IDF

#: Posts whose terms one task counts.
POSTS_PER_TASK = 100_000


def term_frequencies(texts: DataFrame, id_col: str = "tweet_id") -> DataFrame:
    """(id, term, tf): lower-cased runs of two or more word characters; ``texts`` has one row per id.

    A text's terms are sorted and counted within its row, so no task holds the terms of many texts."""
    terms = texts.select(id_col, F.sort_array(F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0)).alias("_terms"))
    # No filter on _terms: it would be moved below the projection and search every text a second time.
    ends = F.transform("_terms", lambda term, i: F.when(F.coalesce(F.get("_terms", i + 1) != term, F.lit(True)), i + 1))
    last = F.filter(ends, lambda end: end.isNotNull())
    runs = F.transform("_last", lambda end, i: F.struct(
        F.get("_terms", end - 1).alias("term"), (end - F.coalesce(F.get("_last", i - 1), F.lit(0))).cast("long").alias("tf")))
    return terms.withColumn("_last", last).select(id_col, F.inline(runs))


def pruned_vocabulary(tf: DataFrame, n_docs: DataFrame, min_df: int = 5, max_df: float = 0.7,
                      max_terms: int = 2000) -> DataFrame:
    """Terms with min_df <= df <= max_df * N, then the ``max_terms`` with the
    highest df (ties by term). ``n_docs`` is a one-row frame with column N."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    kept = (df.crossJoin(F.broadcast(n_docs))
            .where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * F.col("N"))))
    return top_k(kept, [F.col("df").desc(), F.col("term").asc()], max_terms)


def _tf_vocab(spark: SparkSession, data_dir: str):
    """Term frequencies over the vocabulary, with a post's rows in one task, and the number of posts."""
    tweets = read_table(spark, data_dir, "tweets")
    tasks = -(-tweets.count() // POSTS_PER_TASK) or 1
    texts = distinct_posts(tweets.repartition(tasks, "tweet_id")).where(F.col("text").isNotNull())
    n_docs = texts.agg(F.count(F.lit(1)).alias("N"))
    tf = term_frequencies(texts)
    vocab = pruned_vocabulary(tf, n_docs)
    # The vocabulary holds at most 2000 terms: a broadcast of bounded size.
    return tf.join(F.broadcast(vocab), "term"), n_docs


def tweet_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag of words per post over the pruned vocabulary."""
    tfv, _ = _tf_vocab(spark, data_dir)
    return tfv.select("tweet_id", "term", "tf")


def tweet_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF with smoothed idf ln((1+N)/(1+df)) + 1, L2-normalised per post."""
    tfv, _ = _tf_vocab(spark, data_dir)
    raw = tfv.select("tweet_id", "term",
                     (F.col("tf") * (F.log((F.col("N") + 1) / (F.col("df") + 1)) + 1)).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("tweet_id")))
    return raw.select("tweet_id", "term", (F.col("raw") / norm).alias("weight"))


_TERMS_SQL = f"""
WITH {POSTS_CTE},
n AS (SELECT count(*) AS N FROM texts),
tt AS (SELECT tweet_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM texts),
tf AS (SELECT tweet_id, term, count(*) AS tf FROM tt GROUP BY 1, 2),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
vocab AS (SELECT term, df FROM dfs, n WHERE df >= 5 AND df <= 0.7 * n.N ORDER BY df DESC, term LIMIT 2000),
tfv AS (SELECT tf.tweet_id, tf.term, tf.tf, vocab.df FROM tf JOIN vocab USING (term))
"""

TWEET_TERM_COUNTS_SQL = _TERMS_SQL + "SELECT tweet_id, term, tf FROM tfv"

TWEET_TFIDF_SQL = _TERMS_SQL + """,
raw AS (SELECT tweet_id, term, tf * (ln((1 + n.N) / (1 + df)) + 1) AS raw FROM tfv, n)
SELECT tweet_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY tweet_id)) AS weight FROM raw
"""


# ---------------------------------------------------------------- timestamps

_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_CLASSIC = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (" + "|".join(_MONTHS)
            + r") (\d{2}) (\d{2}):(\d{2}):(\d{2}) \+0000 (\d{4})$")
_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$"


def parse_post_time(c: Column) -> Column:
    """Lenient UTC timestamp (no zone) from 'Www Mmm dd HH:MM:SS +0000 yyyy' or
    'yyyy-mm-ddTHH:MM:SSZ'; NULL for anything else, including impossible dates."""
    months = F.create_map(*[x for i, m in enumerate(_MONTHS) for x in (F.lit(m), F.lit(f"{i + 1:02d}"))])
    classic = F.concat_ws("-", F.regexp_extract(c, _CLASSIC, 7),
                          months[F.regexp_extract(c, _CLASSIC, 2)],
                          F.regexp_extract(c, _CLASSIC, 3))
    classic = F.concat(classic, F.lit(" "), F.regexp_extract(c, _CLASSIC, 4), F.lit(":"),
                       F.regexp_extract(c, _CLASSIC, 5), F.lit(":"), F.regexp_extract(c, _CLASSIC, 6))
    iso = F.concat(F.regexp_extract(c, _ISO, 1), F.lit("-"), F.regexp_extract(c, _ISO, 2), F.lit("-"),
                   F.regexp_extract(c, _ISO, 3), F.lit(" "), F.regexp_extract(c, _ISO, 4), F.lit(":"),
                   F.regexp_extract(c, _ISO, 5), F.lit(":"), F.regexp_extract(c, _ISO, 6))
    text = F.when(c.rlike(_CLASSIC), classic).when(c.rlike(_ISO), iso)
    return F.to_timestamp_ntz(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("string"))


def tweet_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed post times, NULL where the text cannot be parsed."""
    return _posts(spark, data_dir).select("tweet_id", parse_post_time(F.col("tweet_time")).alias("posted_at"))


TWEET_TIMESTAMPS_SQL = f"""
WITH {POSTS_CTE}
SELECT tweet_id,
       CASE WHEN regexp_matches(tweet_time, '{_CLASSIC}')
              THEN try_strptime(tweet_time, '%a %b %d %H:%M:%S +0000 %Y')
            WHEN regexp_matches(tweet_time, '{_ISO}')
              THEN try_strptime(tweet_time, '%Y-%m-%dT%H:%M:%SZ') END AS posted_at
FROM posts
"""


def tweet_word_frequency(spark: SparkSession, data_dir: str, word: str = "#riverstrong") -> DataFrame:
    """How often ``word`` stands between single spaces in each post, case and punctuation included."""
    pieces = F.split("text", " ", -1)
    return _texts(spark, data_dir).select("tweet_id", "user_id", F.size(F.filter(pieces, lambda p: p == word)).cast("bigint").alias("occurrences"))


TWEET_WORD_FREQUENCY_SQL = f"""
WITH {POSTS_CTE}
SELECT tweet_id, user_id, len(list_filter(string_split(text, ' '), lambda p: p = '#riverstrong')) AS occurrences FROM texts
"""


# ---------------------------------------------------------------- file formats


def export_posts(tweets: DataFrame, out_dir: str) -> None:
    """Write all rows once in each of five formats, one folder per format."""
    write_lossless_csv(tweets, f"{out_dir}/csv_header")
    write_lossless_csv(tweets, f"{out_dir}/csv_plain", header=False)
    write_lossless_csv(tweets, f"{out_dir}/csv_semicolon", sep=";")
    json_sink(tweets, f"{out_dir}/json")
    write_lines(tweets, f"{out_dir}/text")


def load_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the five folders hold, with the format's name before the four declared columns."""
    schema = SCHEMAS["tweets"]
    loaded = {
        "csv_header": read_lossless_csv(spark, f"{out_dir}/csv_header", schema),
        "csv_plain": read_lossless_csv(spark, f"{out_dir}/csv_plain", schema, header=False),
        "csv_semicolon": read_lossless_csv(spark, f"{out_dir}/csv_semicolon", schema, sep=";"),
        "json": json_scan(spark, f"{out_dir}/json", schema),
        "text": read_lines(spark, f"{out_dir}/text", schema),
    }
    tagged = [df.select(F.lit(name).alias("format"), *schema.names) for name, df in loaded.items()]
    return reduce(DataFrame.unionByName, tagged)


def post_file_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export all post rows in five file formats and read every set of files back."""
    out = out_dir or scratch_path(spark, "posts")
    export_posts(read_table(spark, data_dir, "tweets"), out)
    return load_posts(spark, out)


POST_FILE_RELOAD_SQL = """
SELECT f.format, t.* FROM (SELECT unnest(['csv_header', 'csv_plain', 'csv_semicolon', 'json', 'text']) AS format) f, tweets t
"""

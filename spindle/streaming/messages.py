"""Message-stream capture: parse JSON payloads, keep English messages that
mention topic keywords, sanitise them, and fan each micro-batch out to raw
JSON, CSV and text sinks until a row budget is reached.

The same column expressions serve the batch form (every accepted message)
and the Structured Streaming job, so both give identical rows.

Exactly-once behaviour: every micro-batch writes into folders named by its
batch id with overwrite, so a batch replayed after a restart replaces its own
output; ids already written in earlier batches are anti-joined away, and the
row budget counts what is already on disk, so a restart neither duplicates
nor loses rows.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException, StreamingQueryException

from spindle.session import scratch_path
from spindle.sources.tables import SCHEMAS, read_table, stream_pattern

# Topic keywords matched as case-insensitive substrings of the message text.
KEYWORDS = ["riverrun", "floodwatch", "canalday", "harborlights"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ])),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("limit", T.StringType()),
])

OUTPUT_COLUMNS = ["id", "created_at", "user_name", "location", "text"]

# Options of the CSV sink that keep every value as it is. Sanitised values are ASCII, so
# the sign for NULL cannot be one of them.
CSV_OPTIONS = {"header": True, "nullValue": "\u2205", "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def ascii_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def clean_text(c: Column) -> Column:
    """ASCII only; commas to spaces; double quotes removed; underscore runs to
    one space; white space runs (line breaks included) to one space; trimmed."""
    t = ascii_only(c)
    t = F.regexp_replace(t, ",", " ")
    t = F.regexp_replace(t, '"', "")
    t = F.regexp_replace(t, "_+", " ")
    t = F.regexp_replace(t, r"\s+", " ")
    return F.trim(t)


def accepted_messages(raw: DataFrame, keywords: list[str] = KEYWORDS) -> DataFrame:
    """(seq, payload, id, created_at, user_name, location, text) of valid,
    non-notice English messages whose text contains a keyword."""
    m = raw.select("seq", "payload", F.from_json("payload", MESSAGE_SCHEMA).alias("m"))
    lower = F.lower(F.col("m.text"))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | F.contains(lower, F.lit(k))
    ok = (F.col("m").isNotNull() & F.col("m.id").isNotNull() & F.col("m.limit").isNull()
          & (F.col("m.lang") == "en") & F.coalesce(hit, F.lit(False)))
    return m.where(ok).select(
        "seq", "payload", F.col("m.id").alias("id"), ascii_only(F.col("m.created_at")).alias("created_at"),
        F.regexp_replace(ascii_only(F.col("m.user.name")), ",", "").alias("user_name"),
        F.regexp_replace(ascii_only(F.col("m.user.location")), ",", "").alias("location"),
        clean_text(F.col("m.text")).alias("text"))


def stream_sanitize_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted message once (the copy with the smallest seq), sanitised."""
    a = accepted_messages(read_table(spark, data_dir, "tweet_stream"))
    first = a.groupBy("id").agg(F.min("seq").alias("seq"))
    return a.join(first, ["id", "seq"]).select(*OUTPUT_COLUMNS)


STREAM_SANITIZE_ALL_SQL = r"""
WITH j AS (SELECT seq, payload FROM tweet_stream WHERE json_valid(payload)),
m AS (SELECT seq, payload,
             TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS id,
             json_extract_string(payload, '$.created_at') AS created_at,
             json_extract_string(payload, '$.user.name') AS name,
             json_extract_string(payload, '$.user.location') AS location,
             json_extract_string(payload, '$.text') AS text,
             json_extract_string(payload, '$.lang') AS lang,
             json_extract(payload, '$.limit') AS lim
      FROM j),
a AS (SELECT * FROM m WHERE id IS NOT NULL AND lim IS NULL AND lang = 'en'
        AND (contains(lower(text), 'riverrun') OR contains(lower(text), 'floodwatch')
             OR contains(lower(text), 'canalday') OR contains(lower(text), 'harborlights'))),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM a) WHERE rn = 1)
SELECT id,
  regexp_replace(created_at, '[^\x00-\x7F]', '', 'g') AS created_at,
  replace(regexp_replace(name, '[^\x00-\x7F]', '', 'g'), ',', '') AS user_name,
  replace(regexp_replace(location, '[^\x00-\x7F]', '', 'g'), ',', '') AS location,
  trim(regexp_replace(regexp_replace(replace(replace(regexp_replace(text, '[^\x00-\x7F]', '', 'g'), ',', ' '), '"', ''),
       '_+', ' ', 'g'), '\s+', ' ', 'g')) AS text
FROM f
"""


# ---------------------------------------------------------------- streaming job


def _written_before(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    """Ids written by earlier batches (a replayed batch's own output excluded)."""
    try:
        ids = spark.read.parquet(f"{out_dir}/ids")
    except AnalysisException:
        return None
    return ids.where(F.col("batch") < batch_id).select("id")


def _fan_out(spark: SparkSession, out_dir: str, max_rows: int, full: threading.Event):
    """foreachBatch body: new accepted ids only, within the remaining budget,
    written idempotently under this batch's id. Sets ``full`` when the budget is used up."""
    def run(batch: DataFrame, batch_id: int) -> None:
        seen = _written_before(spark, out_dir, batch_id)
        done = 0 if seen is None else seen.count()
        rows = batch.groupBy("id").agg(F.min("seq").alias("seq"))
        rows = batch.join(rows, ["id", "seq"])
        if seen is not None:
            rows = rows.join(seen, "id", "left_anti")
        left = max_rows - done
        if left <= 0:
            full.set()
            return
        rows = rows.orderBy("seq").limit(left).persist()
        tag = f"batch={batch_id}"
        rows.select("payload").write.mode("overwrite").text(f"{out_dir}/raw/{tag}")
        rows.select(*OUTPUT_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir}/csv/{tag}")
        rows.select("text").write.mode("overwrite").text(f"{out_dir}/text/{tag}")
        rows.select("id").write.mode("overwrite").parquet(f"{out_dir}/ids/{tag}")
        if rows.count() == left:
            full.set()
        rows.unpersist()
    return run


def capture_stream(spark: SparkSession, source_dir: str, out_dir: str, max_rows: int = 300,
                   checkpoint: str | None = None, file_glob: str = "*.parquet") -> None:
    """Run the capture over the Parquet files of (seq, arrived_at, payload)
    in ``source_dir``, which may be a pattern, with names matching ``file_glob``, one file a batch, until ``max_rows``
    messages are kept or the available input is consumed."""
    full = threading.Event()
    src = (spark.readStream.schema(SCHEMAS["tweet_stream"]).option("pathGlobFilter", file_glob)
           .option("maxFilesPerTrigger", 1).parquet(source_dir))
    acc = accepted_messages(src)
    q = (acc.writeStream.foreachBatch(_fan_out(spark, out_dir, max_rows, full))
         .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).start())
    try:
        while not q.awaitTermination(1):
            if full.is_set():
                q.stop()
    except StreamingQueryException:
        if not full.is_set():  # stopping may interrupt a batch, which has nothing left to write
            raise


def read_capture(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sanitised rows written by :func:`capture_stream` (CSV sink)."""
    schema = "id bigint, created_at string, user_name string, location string, text string"
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(f"{out_dir}/csv")


def stream_keyword_capture(spark: SparkSession, data_dir: str, max_rows: int = 300,
                           out_dir: str | None = None) -> DataFrame:
    """Capture up to ``max_rows`` accepted messages from the stream table and
    return the sanitised rows the CSV sink holds."""
    out = out_dir or scratch_path(spark, "capture")
    capture_stream(spark, stream_pattern(data_dir, "tweet_stream"), out, max_rows)
    return read_capture(spark, out).select(*OUTPUT_COLUMNS)

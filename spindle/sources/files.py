"""File sources and sinks: CSV, JSON lines, plain text, partitioned folders."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: CSV options that bring every value back as it was: quotes doubled, line breaks kept inside
#: quotes, outer spaces kept, ``\N`` for NULL.
LOSSLESS_CSV = {"nullValue": "\\N", "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Characters that would end a field or a line, and how text lines write them.
LINE_ESCAPES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D"}
#: NULL in a text line; no escaped value looks like it.
LINE_NULL = "%-"


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row and inferred column types (one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def csv_scan_schema(spark: SparkSession, path: str, schema: T.StructType,
                    header: bool = False) -> DataFrame:
    """CSV read against a declared schema: no inference pass."""
    return spark.read.schema(schema).csv(path, header=header)


def csv_scan_dialect(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                     encoding: str = "ISO-8859-1", header: bool = True) -> DataFrame:
    """Separator and encoding chosen by the caller; malformed lines are dropped."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("encoding", encoding)
            .option("mode", "DROPMALFORMED").csv(path, header=header))


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A folder of JSON-lines documents read against a declared schema."""
    return spark.read.schema(schema).json(path)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with a header row."""
    df.write.mode(mode).option("header", True).csv(path)


def json_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write nested records as JSON lines."""
    df.write.mode(mode).json(path)


def text_sink(df: DataFrame, path: str, sep: str = "\t", n_files: int | None = None,
              mode: str = "overwrite") -> None:
    """Write one line per row (columns joined by ``sep``), one file per partition.

    An ordered DataFrame keeps its order across the part files because the
    sort range-partitions it; ``n_files`` coalesces without a new shuffle.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    out = df.select(line.alias("value"))
    if n_files:
        out = out.coalesce(n_files)
    out.write.mode(mode).text(path)


def partitioned_sink(df: DataFrame, path: str, key: str, fmt: str = "csv",
                     mode: str = "overwrite") -> None:
    """One output folder per key value, written by a single job.

    Rows are clustered by the key first so each task writes few files; adaptive
    execution splits a key with very many rows over several tasks and files.
    """
    (df.hint("rebalance", key).write.mode(mode).partitionBy(key)
     .format(fmt).option("header", True).save(path))


def with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in df.schema])


def write_lossless_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    """CSV files that ``read_lossless_csv`` reads back unchanged. A text that looks like NULL gets one more backslash."""
    marked = with_texts(df, lambda c: F.regexp_replace(c, r"^(\\+N)\z", r"\\$1"))
    marked.write.options(**LOSSLESS_CSV).csv(path, header=header, sep=sep)


def read_lossless_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True, sep: str = ",") -> DataFrame:
    """Read such files against their declared schema. A record that doesn't fit stops the read instead of losing values."""
    marked = spark.read.schema(schema).options(**LOSSLESS_CSV, mode="FAILFAST").csv(path, header=header, sep=sep)
    return with_texts(marked, lambda c: F.regexp_replace(c, r"^\\(\\+N)\z", "$1"))


def line_field(value: Column) -> Column:
    """A value as it stands in a text line."""
    text = reduce(lambda c, e: F.replace(c, F.lit(e[0]), F.lit(e[1])), LINE_ESCAPES.items(), value.cast("string"))
    return F.coalesce(text, F.lit(LINE_NULL))


def write_lines(df: DataFrame, path: str) -> None:
    """One text line per row, fields parted by tabs; ``read_lines`` reads them back unchanged."""
    df.select(F.concat_ws("\t", *[line_field(F.col(c)) for c in df.columns]).alias("value")).write.text(path)


def read_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Split text lines at tabs into the columns of ``schema``."""
    def value(field: Column) -> Column:
        text = reduce(lambda c, e: F.replace(c, F.lit(e[1]), F.lit(e[0])), reversed(LINE_ESCAPES.items()), field)
        return F.when(field != LINE_NULL, text)

    fields = F.split("value", "\t", -1)
    return text_scan(spark, path).select(*[value(fields[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])

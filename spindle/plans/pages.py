"""Stored web-page jobs: table cells, and a typed register of power reactors with the fleet it describes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.sources.html import extract_rows, extract_tables
from spindle.sources.tables import read_table

#: The register's columns in the order of a page's cells.
REACTOR_COLUMNS = ["name", "unit", "type", "model", "status", "net_mw", "gross_mw", "construction", "operation", "closure"]
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]
#: Day, month and year, parted by spaces, a hyphen or a slash.
DAY_FIRST = r"^0*(\d{1,2})(?: +|-|/)([A-Za-z]+|0*\d{1,2})(?: +|-|/)(\d{4})$"


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the first table of every stored page, short rows padded and
    sub-header rows dropped."""
    return extract_tables(read_table(spark, data_dir, "pages"))


def plain_number(text: Column) -> Column:
    """A number made of digits and at most one decimal point; NULL for any other text."""
    return F.when(text.rlike(r"^(\d+\.?\d*|\.\d+)$"), text.try_cast("double"))


def day_first_date(text: Column) -> Column:
    """A date such as '5 Mar 1971', '05/03/1971' or '5-March-1971'; NULL for any other text and for days that don't exist."""
    name = F.lower(F.regexp_extract(text, DAY_FIRST, 2))
    numbers = F.create_map(*[F.lit(x) for i, m in enumerate(MONTHS, 1) for x in dict.fromkeys([m, m[:3]]) for x in (x, str(i))])
    month = F.coalesce(numbers[name], F.when(name.rlike(r"^\d+$"), name).try_cast("int").cast("string"))
    date = F.concat_ws("-", F.regexp_extract(text, DAY_FIRST, 3), month, F.regexp_extract(text, DAY_FIRST, 1))
    return F.when(text.rlike(DAY_FIRST) & month.isNotNull(), F.try_to_date(date, "y-M-d"))


def reactor_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per reactor listed in the first table of a stored country page; unreadable cells are NULL."""
    pages = read_table(spark, data_dir, "reactor_pages")
    cells = extract_rows(pages).where(F.col("row") > 1)
    texts = {name: F.nullif(F.get("cells", F.lit(i)), F.lit("")) for i, name in enumerate(REACTOR_COLUMNS)}
    typed = {name: plain_number(c) if name.endswith("_mw") else day_first_date(c) if i > 6 else c
             for i, (name, c) in enumerate(texts.items())}
    return (cells.join(pages.select("page_id", "country"), "page_id")
            .select("page_id", "row", "country", *[c.alias(name) for name, c in typed.items()]))


def reactor_fleet_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactors in service and their net capacity at the end of every year, per country.

    A reactor listed on several pages counts once. Those without a first day of
    operation are left out, and so are those shut down on an unknown day.
    """
    reactors = (reactor_register(spark, data_dir).select("country", *REACTOR_COLUMNS).distinct()
                .where(F.col("operation").isNotNull() & ~(F.col("status").eqNullSafe("Shut down") & F.col("closure").isNull())))
    first, end = F.year("operation"), F.year("closure")
    reactors = reactors.select("country", "net_mw", first.alias("first"), end.alias("end"))
    last = reactors.agg(F.max(F.greatest("first", "end")).alias("last"))
    reactors = reactors.crossJoin(F.broadcast(last))  # one row
    through = F.coalesce(F.col("end") - 1, "last")
    served = (reactors.where(F.col("first") <= through).select("country", "net_mw", F.explode(F.sequence("first", through)).alias("year"))
              .groupBy("country", "year").agg(F.count("*").alias("reactors"), F.sum("net_mw").alias("net_mw")))
    years = (reactors.groupBy("country").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .select("country", F.explode(F.sequence("first", "last")).alias("year")))
    return years.join(served, ["country", "year"], "left").select(
        "country", "year", F.coalesce("reactors", F.lit(0)).alias("reactors"), F.coalesce("net_mw", F.lit(0.0)).alias("net_mw"))

"""The reactor register and fleet on pages made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spindle.plans import pages

HEAD = "<tr>" + "".join(f"<th>{c}</th>" for c in pages.REACTOR_COLUMNS) + "</tr>"


def page(*rows):
    return "<!-- <table><tr><td>no</td></tr></table> --><TABLE>" + HEAD + "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows) + "</TABLE><table><tr><td>second</td></tr></table>"


@pytest.fixture
def folder(spark, tmp_path):
    rows = [
        (1, "Aland", page(["A &amp; B", 1, "PWR", "X", "Operational", "900", "1,000", "05/03/1970", "5 Mar 1980", ""],
                          ["C", 1, "PWR", "X", "Shut down", "10.5", "n/a", "unknown", "1-JAN-1981", "31 December 1982"],
                          ["D", 1, "BWR", "", "Shut down", "70", "", "", "1 January 1981", ""],
                          ["E", 1, "BWR", "Y", "Planned", "5", "5", "30 Feb 1990", "", ""],
                          ["F", 1, "BWR", "Y", "Shut down", "8", "8", "", "2 May 1984", "9 May 1984", "one too many"])),
        (2, "Aland", page(["A &amp; B", 1, "PWR", "X", "Operational", "900", "1,000", "05/03/1970", "5 Mar 1980"])),
        (3, "Bland", page(["G", 1, "PWR", "Z", "Operational", "", "", "", "007 sept 1985", ""], ["H", 1, "", "", "", ".5", ".", "", "07 Sep 1983", ""])),
        (4, "Cland", "<p>nothing here</p>"),
    ]
    spark.createDataFrame(rows, "page_id long, country string, html string").write.parquet(str(tmp_path / "reactor_pages.parquet"))
    return str(tmp_path)


def test_register_keeps_rows_with_unreadable_cells(spark, folder):
    got = {(r["page_id"], r["row"]): r for r in pages.reactor_register(spark, folder).collect()}
    assert sorted(got) == [(1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (2, 2), (3, 2), (3, 3)]
    first = got[1, 2]
    assert (first["name"], first["unit"], first["net_mw"], first["gross_mw"]) == ("A & B", "1", 900.0, None)
    assert (first["construction"], first["operation"], first["closure"]) == (dt.date(1970, 3, 5), dt.date(1980, 3, 5), None)
    assert (got[1, 3]["net_mw"], got[1, 3]["construction"], got[1, 3]["operation"]) == (10.5, None, dt.date(1981, 1, 1))
    assert got[1, 4]["model"] is None and got[1, 5]["construction"] is None
    assert got[3, 2]["operation"] is None  # four letters are no month's short name
    assert (got[3, 3]["net_mw"], got[3, 3]["gross_mw"]) == (0.5, None)


def test_fleet_counts_each_reactor_once(spark, folder):
    got = {(r["country"], r["year"]): (r["reactors"], r["net_mw"]) for r in pages.reactor_fleet_by_year(spark, folder).collect()}
    assert got == {("Aland", 1980): (1, 900.0), ("Aland", 1981): (2, 910.5), ("Aland", 1982): (1, 900.0), ("Aland", 1983): (1, 900.0),
                   ("Aland", 1984): (1, 900.0), ("Bland", 1983): (1, 0.5), ("Bland", 1984): (1, 0.5)}


def test_dates_need_day_month_and_year(spark):
    texts = ["5 Mar 1971", "05 March 1971", "05/03/1971", "5-3-1971", "5 mAR 1971", "1971", "5 3", "31/04/1971", "5 Marc 1971", "", None, "5/13/1971"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", pages.day_first_date(F.col("t")).alias("d"))
    assert [r["d"] for r in rows.orderBy("i").collect()] == [dt.date(1971, 3, 5)] * 5 + [None] * 7

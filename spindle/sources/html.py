"""Tables inside stored HTML pages, extracted on the executors.

Spark has no HTML parser, so each task parses its own pages with the
standard-library ``html.parser`` inside ``mapInPandas`` (Arrow batches in and
out); the result is a long (page, row, col, text) table that the rest of a
plan handles with ordinary DataFrame operations.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _TableRows(HTMLParser):
    """Collect rows of the n-th table in document order as (cells, all_th)."""

    def __init__(self, index: int = 1):
        super().__init__(convert_charrefs=True)
        self.index = index
        self.seen = 0
        self.depth = 0
        self.rows: list[tuple[list[str], bool]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None
        self._all_th = True
        self.done = False

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth == 0:
                self.seen += 1
                if self.seen == self.index:
                    self.depth = 1
                    return
            elif self.depth > 0:
                self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._finish_row()
            self._row, self._all_th = [], True
        elif tag in ("td", "th"):
            if self._row is None:
                self._row, self._all_th = [], True
            self._finish_cell()
            self._cell = []
            if tag == "td":
                self._all_th = False

    def handle_endtag(self, tag):
        if self.done or self.depth == 0:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._finish_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._finish_cell()
        elif tag == "tr":
            self._finish_row()

    def handle_data(self, data):
        if self.depth >= 1 and self._cell is not None:
            self._cell.append(data)

    def _finish_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell).strip())
        self._cell = None

    def _finish_row(self):
        self._finish_cell()
        if self._row is not None and self._row:
            self.rows.append((self._row, self._all_th))
        self._row = None


def table_rows(html: str | None, index: int = 1) -> list[list[str | None]]:
    """The rows of the index-th table: the first row sets the width, later all-header
    rows are dropped, short rows padded with None, long rows cut to the width."""
    p = _TableRows(index)
    try:
        p.feed(html or "")
        p.close()
    except Exception:  # a malformed page yields whatever was parsed before the error
        pass
    p._finish_row()
    width = len(p.rows[0][0]) if p.rows else 0
    return [(cells + [None] * width)[:width] for i, (cells, all_th) in enumerate(p.rows) if i == 0 or not all_th]


def extract_rows(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", index: int = 1) -> DataFrame:
    """``page_id, row, cells``: the kept rows of each page's index-th table, numbered from 1."""
    def run(batches):
        for batch in batches:
            rows = [(page, n, cells) for page, html in zip(batch[id_col], batch[html_col])
                    for n, cells in enumerate(table_rows(html, index), 1)]
            yield pd.DataFrame(rows, columns=["page_id", "row", "cells"])
    return pages.select(id_col, html_col).mapInPandas(run, "page_id long, row int, cells array<string>")


def extract_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", index: int = 1) -> DataFrame:
    """Long (page_id, row, col, text) cells of each page's index-th table."""
    cells = extract_rows(pages, id_col, html_col, index).select("page_id", "row", F.posexplode("cells").alias("col", "text"))
    return cells.withColumn("col", F.col("col") + 1)

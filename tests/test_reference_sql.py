"""Every plan function that has a reference SQL constant beside it
(``<NAME>_SQL`` next to ``name``) must return the same rows as that SQL run in
DuckDB over the same Parquet tables, on the regular and the odd data sets."""

import importlib
import pkgutil

import pytest

import spindle.plans
import spindle.streaming
from tests.support import compare_frames, duckdb_query, sf_dir, spark_to_pandas


def _pairs():
    out = []
    modules = [f"{package.__name__}.{mod.name}" for package in (spindle.plans, spindle.streaming)
               for mod in pkgutil.iter_modules(package.__path__)]
    for name in modules:
        m = importlib.import_module(name)
        for attr in dir(m):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(m, attr[:-4].lower(), None)
                if callable(fn) and fn.__module__ == name:
                    out.append(pytest.param(fn, getattr(m, attr), id=f"{name.split('.')[-1]}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_reference_sql(spark, fn, sql, folder):
    data_dir = sf_dir(folder)
    got = spark_to_pandas(fn(spark, data_dir))
    want = duckdb_query(data_dir, sql)
    msg = compare_frames(got, want)
    assert msg is None, msg

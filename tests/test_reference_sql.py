"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

import importlib
import os

import pytest

import compare

PLANS = [importlib.import_module("lockstep.plans.customers"), importlib.import_module("lockstep.plans.claims"),
         importlib.import_module("lockstep.plans.nightly"), importlib.import_module("lockstep.plans.governance")]
NAMES = sorted(p.stem for p in compare.SQL_DIR.glob("*.sql"))
SETS = ["sf0.001", "odd"]


def plan(name):
    for m in PLANS:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=SETS)
def dataset(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_root)}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, compare.duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    report = compare.diff_report(plan(name)(spark, path), con, compare.reference_sql(name))
    assert report is None, report

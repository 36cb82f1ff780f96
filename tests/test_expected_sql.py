"""Every query with expected-result SQL returns what DuckDB computes independently."""

import os

import pytest

from compare import diff, duck_rows, duckdb_for
from conftest import data_root
from lanewise.plans import jobs
from lanewise.plans.expected import expected_sql, expected_star_sql

EXPECTED, OF_STAR = expected_sql(), expected_star_sql()

TOLERANT: dict[str, dict[int, float]] = {}


def _folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    out = ["sf0.01"]
    if root and os.path.isdir(os.path.join(root, "odd")):
        out.append("odd")
    return out


@pytest.fixture(scope="module", params=_folders())
def folder(request):
    path = f"{data_root()}/{request.param}"
    return path, duckdb_for(path)


@pytest.fixture(scope="module")
def star_folder(spark, folder):
    """The folder, with the published star as tables of its connection."""
    path, con = folder
    star = jobs.star_of(spark, path)
    for name, df in {**star.tables(), "stg_loads": star.staged, "int_loads": star.loads}.items():
        con.register(name, df.toArrow())
    return path, con


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_query_matches_expected_sql(spark, folder, name):
    path, con = folder
    got = getattr(jobs, name)(spark, path).collect()
    want = duck_rows(con, EXPECTED[name])
    problem = diff(got, want, tolerant=TOLERANT.get(name))
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(OF_STAR))
def test_star_query_matches_expected_sql(spark, star_folder, name):
    path, con = star_folder
    sql = OF_STAR[name].strip()
    want = duck_rows(con, f"WITH start AS (SELECT 1) {sql}" if sql.startswith(",") else sql)
    problem = diff(getattr(jobs, name)(spark, path).collect(), want, tolerant=TOLERANT.get(name))
    assert problem is None, f"{name}: {problem}"

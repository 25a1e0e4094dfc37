"""Every job with reference SQL returns exactly the rows the SQL states (as a multiset)."""

import pytest

from tillroll.plans import runs
from tillroll.plans import sql as reference

from compare import diff, duck, same, tables

NAMES = reference.names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    path = tables(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, dataset, name):
    path, con = dataset
    result = getattr(runs, f"run_{name}")(spark, path)
    expected = con.execute(reference.load(name)).fetchall()
    got = [tuple(r) for r in result.collect()]
    assert len(result.columns) == len(con.execute(reference.load(name)).description)
    assert same(got, expected), diff(got, expected)

"""Each query that has reference SQL equals it on the sf0.001 tables."""

import pytest

from gleaner import jobs
from gleaner.operators import sql as reference_sql
from tests.compare import diff

NAMES = sorted(reference_sql.all_sql())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf0001, name):
    assert diff(getattr(jobs, name)(spark, sf0001), sf0001, reference_sql.load(name)) is None

"""Test that each query with reference SQL matches its result and has a scalable physical plan."""

import pytest

from careloom.queries import (
    admissions,
    clusters,
    cohorts,
    features,
    outpatients,
    phenotypes,
)
from tests.support import assert_matches_sql, physical_plan

QUERY_SQL_CASES = [
    pytest.param(getattr(module, name[:-4].lower()), sql, id=name[:-4].lower())
    for module in (admissions, clusters, cohorts, features, outpatients, phenotypes)
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and callable(getattr(module, name[:-4].lower(), None))
]


@pytest.mark.parametrize("query, sql", QUERY_SQL_CASES)
def test_query_matches_sql_and_has_scalable_plan(
    spark, odd_warehouse, as_if_large, configure, query, sql
):
    configure("spark.sql.session.timeZone", "America/New_York")
    result = query(spark, odd_warehouse)
    assert_matches_sql(result, odd_warehouse, sql)
    plan = physical_plan(result)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "EvalPython")
        if operator in plan
    ]

"""The library's reference SQL (DuckDB) and its Spark jobs agree on the given and odd tables."""

import os

import pytest

from bloomcart.operators.sql import reference_sql
from bloomcart.plans import catalog_jobs, catalog_maintenance, settlement, shop_insights
from duck import duck_rows, same

JOBS = {}
for module in (catalog_jobs, catalog_maintenance, settlement, shop_insights):
    for name in reference_sql():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    ok, only_spark, only_sql = same(JOBS[name](spark, tables).collect(), duck_rows(tables, reference_sql()[name]))
    assert ok, (only_spark, only_sql)

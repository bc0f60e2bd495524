"""Each report against its reference SQL (DuckDB) over the same Parquet tables."""

import pytest

from mercato.operators import (
    audits_sql,
    backlog_sql,
    baskets_sql,
    categories_sql,
    cohorts_sql,
    customers_sql,
    logistics_sql,
    marts_sql,
    outreach_sql,
    payments_sql,
    quality_sql,
    revenue_sql,
    reviews_sql,
    sellers_sql,
)
from mercato.plans import reports
from mercato.sources import tables_sql
from tests.compare import differences

SQL_MODULES = (
    quality_sql, customers_sql, cohorts_sql, revenue_sql, categories_sql, sellers_sql, audits_sql, tables_sql,
    backlog_sql, baskets_sql, payments_sql, reviews_sql, logistics_sql, marts_sql, outreach_sql,
)

PAIRS = sorted(
    (name[:-4].lower(), getattr(module, name))
    for module in SQL_MODULES
    for name in dir(module)
    if name.endswith("_SQL")
)


def test_every_statement_has_a_job():
    assert all(hasattr(reports, name) for name, _ in PAIRS)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, data_root, dataset, name, sql):
    folder = f"{data_root}/{dataset}"
    df = getattr(reports, name)(spark, folder)
    assert differences(df, folder, sql) == []

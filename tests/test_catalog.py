"""Cross-table catalog jobs against their SQL statements."""

from __future__ import annotations

import pytest

from rareline.plans import catalog
from tests.oracle import assert_same_rows

CASES = [
    (catalog.table_schema_listing, catalog.TABLE_SCHEMA_LISTING_SQL),
    (catalog.category_cardinality_report, catalog.CATEGORY_CARDINALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_text_columns_match_schemas(spark, sf01):
    tables = catalog.source_tables(spark, sf01)
    for name, cols in catalog.TEXT_COLUMNS.items():
        assert [f.name for f in tables[name].schema.fields if f.dataType.simpleString() == "string"] == cols

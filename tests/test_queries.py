"""Check query results against their reference SQL, for every query that defines one."""

import inspect
from datetime import datetime

import pytest

from shelfmill.cli import discover_queries
from shelfmill.plans.quality import find_duplicate_files
from shelfmill.sources.tables import SCHEMAS
from tests.support import LOW_LIMITS_CONF, assert_matches_sql, create_df

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in discover_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize("data", ["medium", "odd", "empty"])
@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folders, query, statement, data):
    assert_matches_sql(query(spark, folders[data]), statement, folders[data])


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_large_data_code_paths_match_reference_sql(
    spark, folders, configure, query, statement
):
    configure(LOW_LIMITS_CONF)
    assert_matches_sql(query(spark, folders["odd"]), statement, folders["odd"])


def test_reexported_file_is_flagged_as_duplicate(spark):
    export_dates = {
        "first": datetime(2024, 3, 4),
        "again": datetime(2024, 3, 5),
        "other": datetime(2024, 3, 6),
    }
    lines = [
        (name, 0, day, day, "b" if name == "other" else "a")
        for name, day in export_dates.items()
    ]
    assert find_duplicate_files(
        create_df(spark, lines, SCHEMAS["category_lines"])
    ).collect() == [("again", "first", 1)]

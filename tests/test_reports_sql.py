"""Every report that has a plain-SQL statement returns the same rows as that statement."""

import pytest

from pulsebook import jobs
from pulsebook.plans import crosscheck
from tests.compare import assert_same, duck_rows, rows_of

NAMES = crosscheck.statement_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, folder):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, base)
    assert_same(rows_of(df), duck_rows(base, crosscheck.statement(name)), f"{name}@{folder}")

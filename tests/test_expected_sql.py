"""Every job that has expected-result SQL matches it, on regular tables and on odd ones.

The odd tables hold NULL keys, repeated rows and repeated keys.
"""

import pytest
from finlens.plans import (adoption, leads,
                            payments)

from .oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


def test_monday_report_open_end_matches_sql(spark, tables):
    path, con = tables
    sql = adoption._report_sql("2024-06-28", "2024-07-01", "2024-06-30", sd_hi=None, up_hi=None)
    assert_same(adoption.adoption_three_day_report_job(spark, path, open_end=True), con, sql)

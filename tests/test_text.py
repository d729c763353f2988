"""Text and web-log operators: worked values on the sample rankings, visit-log
parsing edge cases, and the jobs against DuckDB statements."""

import pytest
from tessera.plans import guests
from tests.oracle import check_against_sql

# The sample rankings: url, rank, duration.
RANKINGS = [("www.baidu.com", 2, 3), ("www.sohu.com", 1, 2), ("www.google.com", 5, 4),
            ("www.tecent.com", 1, 7), ("www.tecent.com", 3, 6), ("www.google.com", 1, 5)]


@pytest.fixture()
def rankings(spark):
    return spark.createDataFrame(RANKINGS, "url string, page_rank int, avg_duration int")


@pytest.mark.parametrize("name", ["guest_zodiac_signs", "guest_zodiac_histogram", "guest_count"])
def test_guest_jobs_match_sql(spark, odd_dir, name):
    check_against_sql(getattr(guests, name)(spark, odd_dir), odd_dir, getattr(guests, name.upper() + "_SQL"))

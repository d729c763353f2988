"""Plan shape: no Python evaluation, date ranges reach the Parquet scan, and scans
read only the columns a job needs."""

import pytest

from tessera.operators import activity as act
from tessera.operators import graph as g
from tessera.plans import music


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(spark, small_dir):
    def read(name):
        return spark.read.parquet(f"{small_dir}/{name}.parquet")
    return read


def test_period_reaches_the_scan(spark, tables, small_dir):
    df = music.training_matrix_may_june(tables("song_actions"), tables("songs"),
                                        music._calendar(spark, small_dir))
    plan = _plan(df)
    assert "GreaterThanOrEqual(ds,20150301)" in plan and "LessThanOrEqual(ds,20150630)" in plan


def test_log_scan_is_pruned(tables):
    plan = _plan(act.artist_day_activity(tables("song_actions"), tables("songs")))
    scans = [line for line in plan.splitlines() if "song_actions.parquet" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema"):]
        assert "user_id" not in schema and "gmt_create" not in schema

"""Streaming jobs fed in several arrivals, with a restart in between, must end with
the same rows as the batch jobs; replaying a batch must not double count."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tessera.operators import activity as act
from tessera.plans import ingest


def _arrivals(source_file, parts, folder):
    """Cut the table into ``parts`` single-file arrivals in day order; the last one
    also carries identical repeats of the first 50 rows, arriving late."""
    table = pq.read_table(source_file)
    order = pc.sort_indices(table, sort_keys=[("ds", "ascending")])
    table = table.take(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i == parts - 1:
            chunk = pa.concat_tables([chunk, table.slice(0, 50)])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths, table.slice(0, 50)


@pytest.fixture(scope="module")
def staged(spark, small_dir):
    source_file = f"{small_dir}/song_actions.parquet"
    raw = spark.read.parquet(source_file)
    paths, late = _arrivals(source_file, 4, tempfile.mkdtemp(prefix="arrivals-"))
    late_df = spark.createDataFrame(late.to_pandas(), raw.schema) if late.num_rows else raw.limit(0)
    return raw, paths, late_df


def _sessions(rows, gap=1_800):
    """Sessions of (user, song, second, type, ds) rows, one after another."""
    out, last = [], {}
    for user, song, at, kind, _ in sorted(set(rows), key=lambda r: (r[2], r)):
        if at - last.get(user, (-gap - 1, None))[0] > gap:
            out.append([user, at, at, 0, 0, set()])
            last[user] = (at, out[-1])
        row = last[user][1]
        row[2], row[3], row[4] = at, row[3] + 1, row[4] + (kind == 1)
        row[5].add(song)
        last[user] = (at, row)
    return sorted((u, a, b, n, p, len(s)) for u, a, b, n, p, s in out)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_sessions_over_midnight_are_joined_without_moving_all_actions_again(spark):
    day = 86_400  # made-up plays: within a day, over midnight, over a whole day, and just too far apart
    plays = [("a", "x", 100 * day + 40_000), ("a", "x", 100 * day + 41_000), ("a", "y", 101 * day - 600), ("a", "y", 101 * day + 600),
             ("b", "x", 101 * day - 901), ("b", "x", 101 * day + 900), *[("c", f"s{i % 7}", 100 * day + 1_800 * i) for i in range(100)]]
    rows = spark.createDataFrame([(u, s, t, 1) for u, s, t in plays], "user_id string, song_id string, at long, action_type int")
    found = act.listening_sessions(rows.selectExpr("user_id", "song_id", "timestamp_seconds(at) AS action_ts", "action_type"))
    got = sorted(found.selectExpr("user_id", "unix_seconds(session_start)", "unix_seconds(session_end)", "actions", "songs").collect())
    assert [tuple(r) for r in got] == [
        ("a", 100 * day + 40_000, 100 * day + 41_000, 2, 1), ("a", 101 * day - 600, 101 * day + 600, 2, 1),
        ("b", 101 * day - 901, 101 * day - 901, 1, 1), ("b", 101 * day + 900, 101 * day + 900, 1, 1),
        ("c", 100 * day, 100 * day + 1_800 * 99, 100, 7)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_the_day_table_is_shuffled_once(spark, small_dir, monkeypatch):
    written = []
    monkeypatch.setattr(ingest, "write_table", lambda df, *a, **k: written.append(df))
    monkeypatch.setattr(ingest, "read_table_at", lambda *a: None)
    ingest.action_log_ingest(spark, small_dir)
    assert _shuffles(written[0]) == 1

"""Song recommendations: equal to a plain Python version, complete for every user,
better than chance, and blind to what happens after the history."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import recommend
from tessera.operators.recommend import ranked, recommend_songs
from tessera.plans import music
from tessera.sources.music import valid_actions
from tessera.sources.tables import read_table
from tests.conftest import data_root


def _plain(plays, songs, size, least):
    artist = dict(songs)
    plays = [(u, s) for u, s in plays if s in artist]
    heard, listeners, by_artist = defaultdict(set), defaultdict(set), defaultdict(Counter)
    for u, s in plays:
        heard[u].add(s)
        listeners[s].add(u)
        by_artist[u][artist[s]] += 1
    audience = {u: min(c, key=lambda a: (-c[a], a)) for u, c in by_artist.items()}
    out = {}
    for u in heard:
        near = {s: sum(audience[v] == audience[u] for v in listeners[s]) for s in artist}
        first = sorted((s for s in artist if near[s] >= least), key=lambda s: (-near[s], -len(listeners[s]), s))
        rest = sorted((s for s in artist if near[s] < least), key=lambda s: (-len(listeners[s]), s))
        out[u] = [s for s in first + rest if s not in heard[u]][:size]
    return out


@pytest.mark.parametrize("seed,size", [(1, 3), (2, 10), (3, 40)])
def test_equal_to_a_plain_version(spark, seed, size):
    rnd = random.Random(seed)
    songs = [(f"s{i:02}", f"a{i % 5}") for i in range(30)]
    plays = [(f"u{int(rnd.random() ** 2 * 25)}", f"s{int(rnd.random() ** 2 * 33):02}") for _ in range(300)]
    plays += [("all", s) for s, _ in songs] + [("most", s) for s, _ in songs[:27]]
    got = defaultdict(list)
    rows = recommend_songs(spark.createDataFrame(plays, "user_id string, song_id string"),
                           spark.createDataFrame(songs + songs[:3], "song_id string, artist_id string"), size, 3)
    for r in sorted(rows.collect(), key=lambda r: r.place):
        got[r.user_id].append(r.song_id)
        assert r.place == len(got[r.user_id])
    assert got == {u: s for u, s in _plain(plays, songs, size, 3).items() if s}


def test_ranks_across_partitions(spark):
    df = spark.range(5000).selectExpr("if(id < 4000, 'a', 'b') as g", "id").repartition(7)
    rows = ranked(df, ["g"], [F.desc("id")]).collect()
    assert all(r["rank"] == (4000 if r.g == "a" else 5000) - r.id for r in rows) and len(rows) == 5000


# With some twenty songs, ten drawn at random are already half of all that were left.
@pytest.mark.parametrize("size,factor", [("sf0.001", 1), ("sf0.01", 2)])
def test_every_user_gets_ten_and_they_beat_chance(spark, size, factor):
    small_dir = os.path.join(data_root(), size)
    rows = music.song_recommendations(spark, small_dir).cache()
    plays = valid_actions(read_table(spark, small_dir, "song_actions").where("action_type = 1")).join(
        read_table(spark, small_dir, "songs").select("song_id").distinct(), "song_id").select("user_id", "song_id", "ds").distinct().toPandas()
    early = plays.ds.astype(str) < "2015-08-01"
    songs = read_table(spark, small_dir, "songs").select("song_id").distinct().count()
    heard = plays[early].groupby("user_id").song_id.agg(set)
    later = plays[~early].groupby("user_id").song_id.agg(set)
    left = {u: songs - len(s) for u, s in heard.items()}
    got = rows.toPandas()
    assert got.groupby("user_id").size().to_dict() == {u: min(10, n) for u, n in left.items() if n}
    assert not any(s in heard[u] for u, s in zip(got.user_id, got.song_id))
    assert list(got.played) == [s in later.get(u, set()) for u, s in zip(got.user_id, got.song_id)]
    chance = sum(10 * len(later.get(u, set()) - heard[u]) / n for u, n in left.items() if n) / len(got)
    assert got.played.mean() > factor * chance


def test_later_plays_change_no_choice(spark, odd_dir, tmp_path):
    for name in ("songs", "song_actions"):
        table = read_table(spark, odd_dir, name)
        if name == "song_actions":
            table = table.where("ds < '20150801'")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    a, b = (music.song_recommendations(spark, d).select("user_id", "place", "song_id").collect() for d in (odd_dir, str(tmp_path)))
    assert sorted(a) == sorted(b)
    assert len(a) > 0


def test_free_ranks_are_found_from_played_ones(spark):
    """Users who played much get as few rows as others, and each free rank is right."""
    rankings = spark.createDataFrame([(a, r, a * 100 + r) for a, n in ((1, 40), (2, 3)) for r in range(1, n + 1)],
                                     "audience long, rank long, song long")
    played = {1: (1, set(range(1, 40)) - {7, 20}), 2: (1, {2, 3, 5, 30}), 3: (2, {1}), 4: (2, set()), 5: (None, set()), 6: (2, {1, 2, 3})}
    users = spark.createDataFrame([(u, a) for u, (a, _) in played.items()], "user long, audience long")
    songs = spark.createDataFrame([(u, a, a * 100 + r) for u, (a, ranks) in played.items() for r in ranks], "user long, audience long, song long")
    found = {r.user: r.ranks for r in recommend._unplayed(users, songs, rankings, 4).collect()}
    assert found == {1: [7, 20, 40], 2: [1, 4, 6, 7], 3: [2, 3], 4: [1, 2, 3], 5: [], 6: []}

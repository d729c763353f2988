"""Repeat plays: complete, better than counting plays, and blind to what comes later."""

import os

import pytest

from tessera.operators import replay
from tessera.plans import classifiers
from tessera.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import duck


def _better(scores, played) -> float:
    """The share of (played, not played) pairs in which the played one scores higher, ties half."""
    ranks = scores.rank()
    yes = int(played.sum())
    return (ranks[played].sum() - yes * (yes + 1) / 2) / (yes * (len(played) - yes))


def test_better_than_the_number_of_plays(spark):
    base = os.path.join(data_root(), "sf0.01")
    got = classifiers.repeat_play_prediction(spark, base).toPandas()
    # Valid days are eight digits; the small tables hold no other text that sorts between them.
    _, rows = duck(base, """
        SELECT user_id, song_id, count(*) FILTER (WHERE action_type = 1 AND ds < '20150701') AS plays,
               coalesce(bool_or(action_type = 1 AND ds BETWEEN '20150701' AND '20150831'), false) AS played
        FROM song_actions WHERE song_id IS NOT NULL AND action_type IN (1, 2, 3) AND try_strptime(ds, '%Y%m%d') IS NOT NULL
        GROUP BY ALL HAVING bool_or(ds < '20150701')""")
    want = {(u, s): (n, p) for u, s, n, p in rows}
    assert len(got) == len(want) and set(zip(got.user_id, got.song_id)) == set(want)
    plays, played = zip(*[want[k] for k in zip(got.user_id, got.song_id)])
    assert list(got.played) == list(played)
    assert got.score.between(0, 1).all()
    by_score, by_plays = _better(got.score, got.played), _better(got.score.__class__(plays), got.played)
    assert by_score > by_plays + 0.02, (by_score, by_plays)


def test_later_actions_change_no_score(spark, odd_dir):
    actions = read_table(spark, odd_dir, "song_actions")
    learn = ("2015-05-01", "2015-06-30")
    a = replay.replay_scores(actions, learn, "2015-07-01").collect()
    b = replay.replay_scores(actions.where("ds < '20150701'"), learn, "2015-07-01").collect()
    assert len(a) > 0 and sorted(a, key=str) == sorted(b, key=str)


def test_nothing_to_learn_from(spark):
    actions = spark.createDataFrame([("u", "s", 1, "20150610"), (None, "s", 2, "20150611")], "user_id string, song_id string, action_type int, ds string")
    got = replay.replay_scores(actions, ("2015-05-01", "2015-06-30"), "2015-07-01")
    assert sorted(map(tuple, got.collect()), key=str) == [("u", "s", 0.5), (None, "s", 0.5)]
    assert replay.replay_scores(actions.limit(0), ("2015-05-01", "2015-06-30"), "2015-07-01").count() == 0
    with pytest.raises(ValueError):
        replay.replay_scores(actions, ("2015-05-01", "2015-07-01"), "2015-07-01")

"""How likely a user is to play a song again that they have dealt with before.

A model learns from what happened after an earlier day, and is then applied to what is
known on a later one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import packed_id, unpacked_id
from tessera.operators import ml
from tessera.session import ensure_checkpoint_dir
from tessera.sources.music import COLLECT, DOWNLOAD, PLAY, compact, valid_actions

PAIR = ["user_id", "song_id"]
#: Days before the day of the forecast that count as recent.
RECENT_DAYS = 14


def pair_features(actions: DataFrame, day: str, end: str | None = None, recent_days: int = RECENT_DAYS) -> DataFrame:
    """``features`` of every user and song with a valid action before ``day`` (``yyyy-MM-dd``),
    from these actions alone, and ``played``: whether the user plays the song from ``day`` to
    ``end`` (both included; false without an ``end``).

    The features are logarithms of counts: the pair's plays, recent plays, downloads, collects, active
    days and days since the last action; the user's plays, songs and days since their last
    action; the song's users and recent plays.
    """
    rows = valid_actions(actions.where(F.col("ds") <= compact(end) if end else F.col("ds") < compact(day)))
    start = F.lit(day).cast("date")
    age, before, a = F.datediff(start, "ds"), F.col("ds") < start, F.col("action_type")
    # The outcome is found with the counts, so that no wide row has to meet it later.
    pairs = rows.groupBy(*PAIR).agg(
        F.count_if(before & (a == PLAY)).alias("plays"), F.count_if(before & (a == PLAY) & (age <= recent_days)).alias("recent"),
        F.count_if(before & (a == DOWNLOAD)).alias("downloads"), F.count_if(before & (a == COLLECT)).alias("collects"),
        F.size(F.collect_set(F.when(before, F.col("ds")))).alias("days"), F.min(F.when(before, age)).alias("idle"),
        F.bool_or(~before & (a == PLAY)).alias("played")).where("idle is not null").checkpoint(eager=True)
    users = pairs.groupBy("user_id").agg(F.sum("plays").alias("user_plays"), F.count(F.lit(1)).alias("user_songs"), F.min("idle").alias("user_idle"))
    songs = pairs.groupBy("song_id").agg(F.count(F.lit(1)).alias("song_users"), F.sum("recent").alias("song_recent"))
    names = ["plays", "recent", "downloads", "collects", "days", "idle", "user_plays", "user_songs", "user_idle", "song_users", "song_recent"]
    # A missing user id is a user like any other.
    joined = (pairs.join(users.withColumnRenamed("user_id", "_user"), F.col("user_id").eqNullSafe(F.col("_user"))).join(songs, "song_id"))
    return joined.select(*PAIR, F.array(*[F.log1p(F.col(c).cast("double")) for c in names]).alias("features"), "played")


def replay_scores(actions: DataFrame, learn: tuple[str, str], day: str, end: str | None = None) -> DataFrame:
    """``score`` (0 to 1) of every user and song with an action before ``day``: how likely the
    user plays the song in the weeks from that day on. With an ``end`` also ``played``: whether
    they do until then.

    ``learn`` is an earlier day and the last day of its outcome, which must lie before
    ``day``. So nothing from ``day`` on can change a score. Without any pair to learn from
    every score is 0.5.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    if learn[1] >= day:
        raise ValueError(f"the outcome to learn from ends on {learn[1]}, not before {day}")
    # The ids are most of what the joins below move.
    actions = actions.withColumns({c: packed_id(c) for c in PAIR})
    ids = [unpacked_id(c).alias(c) for c in PAIR]
    train = pair_features(actions, *learn).withColumn("y", F.col("played").cast("double"))
    train = ml.stable_layout(ml.to_vector(train), PAIR).select("fv", "y").persist()
    rows = ml.to_vector(pair_features(actions, day, end))
    outcome = ["played"] if end else []
    if train.isEmpty():
        return rows.select(*ids, F.lit(0.5).alias("score"), *outcome)
    model = LogisticRegression(featuresCol="fv", labelCol="y", regParam=1e-4, maxIter=100).fit(train)
    train.unpersist()
    # Rounded, as the order in which a cluster adds up can change the last digits.
    return model.transform(rows).select(*ids, F.round(vector_to_array("probability")[1], 9).alias("score"), *outcome)

"""Song recommendations from what listeners with the same favourite artist play.

Every user belongs to the audience of the artist they played most. Songs are ranked by how
many listeners they have in that audience, and by all listeners where it is too small to
tell. Only counts decide, so equal plays always give equal recommendations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

#: Listeners that a song needs within an audience to be ranked there.
MIN_LISTENERS = 5


def ranked(rows: DataFrame, by: list[str], order: list[F.Column | str]) -> DataFrame:
    """``rows`` with their ``rank`` (from 1) within the groups ``by``, for groups of any size.

    All rows are sorted at once over many tasks. A row's rank follows from its place in its
    partition, the sizes of the partitions before it and the first place of its group.
    """
    bits = 33  # of a monotonically increasing id, the lower ones count within a partition
    placed = rows.orderBy(*by, *order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = placed.withColumn("_part", F.shiftright("_id", bits))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("_before"))
    placed = (placed.join(F.broadcast(before), "_part")  # one row per partition
              .withColumn("_place", F.col("_before") + F.col("_id").bitwiseAND((1 << bits) - 1)))
    first = placed.groupBy(*by).agg(F.min("_place").alias("_first"))
    return (placed.join(first, by).withColumn("rank", F.col("_place") - F.col("_first") + 1)
            .drop("_id", "_part", "_before", "_place", "_first"))


def _unplayed(users: DataFrame, played: DataFrame, rankings: DataFrame, size: int) -> DataFrame:
    """``users`` (``user``, ``audience``) with the first ``size`` ranks (``ranks``) of their
    audience's ranking that none of the user's ``played`` songs (``user, audience, song``) has.

    If the i-th of a user's songs in the ranking has rank r, then r - i free ranks come before
    it. So the k-th free rank is k plus the number of songs with fewer than k before them.
    """
    in_order = Window.partitionBy("user").orderBy("rank")
    before = (played.join(rankings.select("audience", "song", "rank"), ["audience", "song"]).select("user", "rank")
              .withColumn("free", F.col("rank") - F.row_number().over(in_order)))
    taken = before.groupBy("user").agg(F.array(*[F.count_if(F.col("free") < k) for k in range(1, size + 1)]).alias("taken"))
    length = rankings.groupBy("audience").agg(F.max("rank").alias("length"))
    free = F.transform(F.coalesce("taken", F.array_repeat(F.lit(0).cast("long"), size)), lambda n, k: n + k + 1)
    return (users.join(taken, "user", "left").join(length, "audience", "left")
            .withColumn("ranks", F.filter(free, lambda r: r <= F.coalesce("length", F.lit(0)))).drop("taken", "length"))


def recommend_songs(plays: DataFrame, songs: DataFrame, size: int = 10,
                    min_listeners: int = MIN_LISTENERS) -> DataFrame:
    """``size`` songs (``user_id, place, song_id``) for every user of ``plays``
    (``user_id, song_id``) that this user has not played; all such songs if there are fewer.

    ``songs`` (``song_id, artist_id``) is the catalog; plays of other songs are ignored. Songs
    with at least ``min_listeners`` listeners in the user's audience come first, by these
    listeners; then all others by all their listeners. Ties go to the song with more
    listeners overall, then to the smaller id.

    Only the ranks of played songs are looked up, and numbers stand for users, songs and
    artists. So the work grows with the plays, and users never meet the whole catalog.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    # Numbered in the order of artists, each of which has the number of its first song.
    catalog = (songs.where("song_id is not null").groupBy("song_id").agg(F.min("artist_id").alias("artist_id"))
               .orderBy("artist_id", "song_id").withColumn("song", F.monotonically_increasing_id()).checkpoint(eager=True))
    artists = catalog.where("artist_id is not null").groupBy("artist_id").agg(F.min("song").alias("artist"))
    numbers = catalog.join(artists, "artist_id", "left").select("song_id", "song", "artist")
    played = (plays.where("user_id is not null").select("user_id", "song_id").join(numbers, "song_id")
              .groupBy("user_id", "song", "artist").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    # Of equally played artists the one with the smaller id.
    users = (played.groupBy("user_id", "artist").agg(F.sum("n").alias("n")).groupBy("user_id")
             .agg(F.min(F.struct(-F.col("n"), F.col("artist").isNull(), "artist"))["artist"].alias("audience"))
             .withColumn("user", F.monotonically_increasing_id()).checkpoint(eager=True))
    played = played.join(users, "user_id").select("user", "audience", "song").checkpoint(eager=True)

    listeners = (catalog.select("song", "song_id").join(played.groupBy("song").agg(F.count(F.lit(1)).alias("listeners")), "song", "left")
                 .fillna(0, ["listeners"]))
    near = (played.where("audience is not null").groupBy("audience", "song").agg(F.count(F.lit(1)).alias("near"))
            .where(F.col("near") >= min_listeners).join(listeners, "song"))
    # The ranking of everyone, -1, has one row per song of the catalog.
    everyone = F.lit(-1).cast("long").alias("audience")
    entries = (near.select("audience", "song", "song_id", "near", "listeners")
               .unionAll(listeners.select(everyone, "song", "song_id", F.lit(0).cast("long"), "listeners")))
    rankings = (ranked(entries, ["audience"], [F.desc("near"), F.desc("listeners"), "song_id"])
                .select("audience", "rank", "song", "song_id").checkpoint(eager=True))

    first = _unplayed(users, played, rankings, size).checkpoint(eager=True)
    chosen = first.select("user", "user_id", "audience", F.posexplode("ranks").alias("at", "rank")).join(rankings, ["audience", "rank"])
    # Where the audience has too few songs, the others come from the ranking of everyone.
    short = first.where(F.size("ranks") < size).select("user", "user_id", F.size("ranks").alias("had"), everyone)
    known = (played.select("user", "song").join(short.select("user"), "user", "left_semi")
             .union(chosen.join(short.select("user"), "user", "left_semi").select("user", "song")).withColumn("audience", everyone))
    rest = (_unplayed(short, known, rankings, size)
            .select("user_id", "audience", "had", F.posexplode("ranks").alias("at", "rank")).withColumn("at", F.col("at") + F.col("had"))
            .where(F.col("at") < size).join(rankings, ["audience", "rank"]))
    return (chosen.select("user_id", "at", "song_id").union(rest.select("user_id", "at", "song_id"))
            .select("user_id", (F.col("at") + 1).alias("place"), "song_id"))

"""Streaming jobs over the rating feed.

Every job takes the folder of the source tables and an output folder. State
and progress live in ``<out>/_checkpoints``; calling a job again with the same
output folder resumes where it stopped, with no row lost or written twice.
Results that are whole-table aggregates are published per micro-batch as a
snapshot (``<out>/<name>/batch=<id>``); appended rows go to Spark's
exactly-once file sink (``<out>/rows``).

No job drops late rows: a rating counts in its event-time day, week or session
however late it arrives, so aggregations run without a watermark. State with a row
per user, movie or session lives in bucketed tables under the output folder, the rest
in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.columns import utc_day
from reelstats.plans.genres import genre_rating_stats
from reelstats.session import new_run_dir
from reelstats.sources import lines, tables
from reelstats.streaming.sinks import MergeSink, SnapshotSink, read_buckets, read_latest, run_until_caught_up, table_stream

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
QUARANTINE_LINES = ["drop_file", "line_no", "line"]


def _ckpt(out: str, name: str) -> str:
    return f"{out}/_checkpoints/{name}"


def _append(df: DataFrame, out: str, name: str):
    return df.writeStream.format("parquet").option("checkpointLocation", _ckpt(out, name)).option(
        "path", f"{out}/{name}"
    )


def _snapshot(df: DataFrame, out: str, name: str, transform, mode: str = "complete"):
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", _ckpt(out, name))
        .foreachBatch(SnapshotSink(f"{out}/{name}", transform))
    )


def _merged(df: DataFrame, out: str, name: str, sink):
    return df.writeStream.option("checkpointLocation", _ckpt(out, name)).foreachBatch(sink)


def ratings_ingest(
    spark: SparkSession,
    root: str,
    out: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Parse arriving ratings CSV lines into a typed ratings table, quarantining bad lines.

    Valid rows are appended to ``<out>/rows`` and invalid lines, unchanged with
    their file and line number, to ``<out>/quarantine``; both through the file
    sink, whose commit log makes each line appear once across restarts.
    """
    parsed = lines.parse_rating_lines(table_stream(spark, root, "rating_lines", max_files_per_trigger))
    run_until_caught_up(
        spark,
        _append(parsed.where("valid").select(*RATING_COLUMNS), out, "rows"),
        _append(parsed.where(~F.col("valid")).select(*QUARANTINE_LINES), out, "quarantine"),
        state_partitions=state_partitions,
    )
    return spark.read.schema(tables.RATINGS_SCHEMA).parquet(f"{out}/rows")


def rating_problem(rating: F.Column, known_movie: F.Column) -> F.Column:
    """Why a rating row is rejected, or null when it is good.

    ``null_rating``, ``rating_out_of_range`` (not one of 0.5, 1.0, ..., 5.0) or
    ``unknown_movie``, the first that applies.
    """
    doubled = rating * F.lit(2.0)
    on_scale = (doubled == F.floor(doubled)) & (doubled >= 1.0) & (doubled <= 10.0)
    return (
        F.when(rating.isNull(), F.lit("null_rating"))
        .when(~on_scale, F.lit("rating_out_of_range"))
        .when(known_movie.isNull(), F.lit("unknown_movie"))
    )


def ratings_validate(
    spark: SparkSession,
    root: str,
    out: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Pass arriving ratings on the half-star scale of a known movie; quarantine the rest with a reason.

    The catalogue is a static table joined to each micro-batch (stream-static
    left join on the distinct catalogue ids).
    """
    ids = tables.movies(spark, root).select("movie_id").distinct().withColumn("known", F.lit(True))
    stream = table_stream(spark, root, "ratings", max_files_per_trigger)
    checked = stream.join(ids, "movie_id", "left").withColumn("reason", rating_problem(F.col("rating"), F.col("known")))
    run_until_caught_up(
        spark,
        _append(checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS), out, "rows"),
        _append(checked.where(F.col("reason").isNotNull()).select(*RATING_COLUMNS, "reason"), out, "quarantine"),
        state_partitions=state_partitions,
    )
    return spark.read.schema(tables.RATINGS_SCHEMA).parquet(f"{out}/rows")


def ratings_dedup(
    spark: SparkSession,
    root: str,
    out: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Drop rows delivered more than once (all four columns equal, nulls equal).

    The state store remembers every distinct row seen; first deliveries are
    appended to ``<out>/rows`` however late their event time.
    """
    stream = table_stream(spark, root, "ratings", max_files_per_trigger)
    run_until_caught_up(
        spark,
        _append(stream.dropDuplicates(RATING_COLUMNS), out, "rows"),
        state_partitions=state_partitions,
    )
    return spark.read.schema(tables.RATINGS_SCHEMA).parquet(f"{out}/rows")


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("n_ratings", T.LongType()),
        T.StructField("n_users", T.LongType()),
        T.StructField("mean_rating", T.DoubleType()),
    ]
)


def daily_ratings(
    spark: SparkSession,
    root: str,
    out: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Per UTC day of rated_at: rows, distinct users and mean non-null rating.

    Two streams: one aggregates rows per day; the other removes repeated (day,
    user) pairs and counts users per day. Both keep only per-day results in
    their output, and the two snapshots are joined when read.
    """
    stream = table_stream(spark, root, "ratings", max_files_per_trigger).withColumn("day", utc_day("rated_at"))
    per_day = stream.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count("rating").alias("k"), F.sum("rating").alias("s")
    )
    users = stream.select("day", "user_id").dropDuplicates(["day", "user_id"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_users")
    )
    run_until_caught_up(
        spark,
        _snapshot(per_day, out, "per_day", None),
        _snapshot(users, out, "users", None),
        state_partitions=state_partitions,
    )
    a = read_latest(spark, f"{out}/per_day", T.StructType.fromJson(per_day.schema.jsonValue()))
    b = read_latest(spark, f"{out}/users", T.StructType.fromJson(users.schema.jsonValue()))
    return a.join(b, "day", "left").select(
        "day",
        F.col("n_ratings").cast("long"),
        F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
        F.try_divide(F.col("s"), F.col("k").cast("double")).alias("mean_rating"),
    )


GENRE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("mean_rating", T.DoubleType()),
        T.StructField("total_movies", T.LongType()),
    ]
)


def genre_rating_stats_stream(
    spark: SparkSession,
    root: str,
    out: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Per-genre statistics kept current as ratings arrive.

    The stream keeps one aggregate per movie (non-null count and sum); each
    micro-batch joins that per-movie table to the static genre bridge and
    publishes the per-genre result.
    """
    bridge = tables.movie_genres(spark, root)
    per_movie = table_stream(spark, root, "ratings", max_files_per_trigger).groupBy("movie_id").agg(
        F.count("rating").alias("k"), F.sum("rating").alias("s")
    )

    def to_genres(batch: DataFrame) -> DataFrame:
        as_ratings = batch.select("movie_id", F.try_divide(F.col("s"), F.col("k").cast("double")).alias("rating"))
        return genre_rating_stats(as_ratings, bridge)

    run_until_caught_up(
        spark,
        _snapshot(per_movie, out, "result", to_genres),
        state_partitions=state_partitions,
    )
    return read_latest(spark, f"{out}/result", GENRE_STATS_SCHEMA)


USER_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("k", T.LongType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("n_users", T.LongType()),
        T.StructField("n_above", T.LongType()),
        T.StructField("percentage", T.DoubleType()),
    ]
)


def share_of_users_above_stream(
    spark: SparkSession,
    root: str,
    out: str,
    threshold: float = 3.0,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Percentage of users whose mean rating is above ``threshold``, kept current.

    ``<out>/users`` keeps the sum and number of each user's ratings. A micro-batch adds its ratings
    there and then publishes the new totals as a one-row version in ``<out>/totals``.
    """

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("bucket", "user_id").agg(F.sum("s").alias("s"), F.sum("k").alias("k"))

    def totals(users: DataFrame) -> DataFrame:
        above = F.count_if(F.try_divide("s", F.col("k").cast("double")) > threshold)
        sums = users.agg(F.count(F.lit(1)).alias("n_users"), above.alias("n_above"))
        share = F.try_divide(F.col("n_above").cast("double"), F.col("n_users").cast("double")) * F.lit(100.0)
        return sums.withColumn("percentage", share)

    rated = F.col("rating").isNotNull().cast("long").alias("k")
    rows = table_stream(spark, root, "ratings", max_files_per_trigger).where(F.col("user_id").isNotNull())
    sink = MergeSink(f"{out}/users", ["user_id"], USER_SUMS_SCHEMA, merge, SnapshotSink(f"{out}/totals", totals))
    writer = _merged(rows.select("user_id", F.coalesce("rating", F.lit(0.0)).alias("s"), rated), out, "users", sink)
    run_until_caught_up(spark, writer, state_partitions=state_partitions)
    # One row even before the first rating: null percentage.
    return read_latest(spark, f"{out}/totals", TOTALS_SCHEMA).agg(F.max("percentage").alias("percentage"))


LATEST_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)


def latest_ratings_stream(
    spark: SparkSession,
    root: str,
    out: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert each user's current rating per movie into a table keyed by (user_id, movie_id).

    The table itself is the state: each micro-batch merges its rows with the stored rows of the buckets it
    touches by ``max(struct(rated_at, rating))``, so a late row with an older time never wins and a repeated
    row changes nothing.
    """

    def merge(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("bucket", "user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("m"))
        return newest.select("bucket", "user_id", "movie_id", "m.*")

    sink = MergeSink(f"{out}/table", ["user_id", "movie_id"], LATEST_SCHEMA, merge)
    run_until_caught_up(
        spark,
        _merged(table_stream(spark, root, "ratings", max_files_per_trigger), out, "table", sink),
        state_partitions=state_partitions,
    )
    return read_buckets(spark, f"{out}/table", LATEST_SCHEMA)


SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("n_ratings", T.LongType()),
        T.StructField("n_movies", T.LongType()),
    ]
)


#: Sessions as they are stored: with the distinct movies, so that two sessions can still become one.
STORED_SESSION_SCHEMA = T.StructType([*SESSION_SCHEMA.fields[:4], T.StructField("movies", T.ArrayType(T.LongType()))])


def user_sessions(
    spark: SparkSession,
    root: str,
    out: str,
    gap: str = "30 minutes",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Rating sessions per user: runs of rows each at most ``gap`` after the previous.

    A gap of exactly ``gap`` continues the session and anything longer starts a new one. ``<out>/sessions``
    keeps all sessions; a new row is a session of its own until it is merged with those of its user, so
    a late row that bridges two sessions makes them one.
    """

    def merge(rows: DataFrame) -> DataFrame:
        user = Window.partitionBy("bucket", "user_id").orderBy("session_start")
        end = F.max("session_end").over(user.rowsBetween(Window.unboundedPreceding, -1))
        starts = rows.withColumn("new", (F.col("session_start") > end + F.expr(f"INTERVAL {gap}")).cast("int"))
        runs = starts.withColumn("run", F.sum(F.coalesce("new", F.lit(0))).over(user.rowsBetween(Window.unboundedPreceding, 0)))
        return runs.groupBy("bucket", "user_id", "run").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_ratings").alias("n_ratings"),
            F.array_distinct(F.flatten(F.collect_list("movies"))).alias("movies"),
        )

    rows = table_stream(spark, root, "ratings", max_files_per_trigger).where(F.col("rated_at").isNotNull()).select(
        "user_id",
        F.col("rated_at").alias("session_start"),
        F.col("rated_at").alias("session_end"),
        F.lit(1).cast("long").alias("n_ratings"),
        F.array_compact(F.array("movie_id")).alias("movies"),
    )
    sink = MergeSink(f"{out}/sessions", ["user_id"], STORED_SESSION_SCHEMA, merge)
    run_until_caught_up(spark, _merged(rows, out, "sessions", sink), state_partitions=state_partitions)
    found = read_buckets(spark, f"{out}/sessions", STORED_SESSION_SCHEMA)
    return found.select(*SESSION_SCHEMA.names[:4], F.size("movies").cast("long").alias("n_movies"))


WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("n_ratings", T.LongType()),
    ]
)


#: About how many days of movies a task adds up to weeks.
DAYS_AT_ONCE = 250_000
DAY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("n_ratings", T.LongType()),
    ]
)


def weekly_top_movies(
    spark: SparkSession,
    root: str,
    out: str,
    k: int = 10,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """For each seven-day window starting at every UTC midnight, the ``k`` most rated movies.

    Ties on the count go to the lower movie id. ``<out>/days`` keeps the number of rows per day and movie,
    to which each micro-batch adds its own. The days of a movie are then added up to its windows, which are
    ranked and published in ``<out>/top``.
    """

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("bucket", "day", "movie_id").agg(F.sum("n_ratings").alias("n_ratings"))

    def rank(days: DataFrame) -> DataFrame:
        first = F.explode(F.sequence(F.col("day") - 6, F.col("day"))).alias("first")
        # All days of a movie come together before a day becomes seven rows.
        parts = days.count() // DAYS_AT_ONCE + 1
        weeks = days.repartition(parts, "movie_id").select("movie_id", first, "n_ratings")
        counts = weeks.groupBy("movie_id", "first").agg(F.sum("n_ratings").alias("n_ratings"))
        order = Window.partitionBy("first").orderBy(F.desc("n_ratings"), F.asc("movie_id"))
        return (
            counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(
                F.timestamp_seconds(F.col("first") * 86400).alias("window_start"),
                F.timestamp_seconds((F.col("first") + 7) * 86400).alias("window_end"),
                F.col("rank").cast("int"),
                "movie_id",
                F.col("n_ratings").cast("long"),
            )
        )

    day = F.unix_date(utc_day("rated_at")).cast("long").alias("day")
    rows = table_stream(spark, root, "ratings", max_files_per_trigger).where(F.col("rated_at").isNotNull())
    sink = MergeSink(f"{out}/days", ["day", "movie_id"], DAY_COUNTS_SCHEMA, merge, SnapshotSink(f"{out}/top", rank))
    writer = _merged(rows.select(day, "movie_id", F.lit(1).cast("long").alias("n_ratings")), out, "days", sink)
    run_until_caught_up(spark, writer, state_partitions=state_partitions)
    return read_latest(spark, f"{out}/top", WEEKLY_SCHEMA)


# Runners: each starts a fresh output folder under the session's work folder.


def stream_ratings_ingest_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return ratings_ingest(spark, root, folder or new_run_dir(spark, "stream_ingest"))


def stream_ratings_validate_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return ratings_validate(spark, root, folder or new_run_dir(spark, "stream_validate"))


def stream_dedup_ratings_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return ratings_dedup(spark, root, folder or new_run_dir(spark, "stream_dedup"))


def stream_daily_ratings_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return daily_ratings(spark, root, folder or new_run_dir(spark, "stream_daily"))


def stream_genre_rating_stats_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return genre_rating_stats_stream(spark, root, folder or new_run_dir(spark, "stream_genre_stats"))


def stream_share_of_users_above_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return share_of_users_above_stream(spark, root, folder or new_run_dir(spark, "stream_share"))


def stream_latest_ratings_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return latest_ratings_stream(spark, root, folder or new_run_dir(spark, "stream_latest"))


def stream_user_sessions_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return user_sessions(spark, root, folder or new_run_dir(spark, "stream_sessions"))


def stream_weekly_top_movies_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return weekly_top_movies(spark, root, folder or new_run_dir(spark, "stream_weekly"))


# Expected-result SQL (DuckDB) for the final result of each stream over a whole table.

STREAM_RATINGS_VALIDATE_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE rating IS NOT NULL AND rating * 2 = floor(rating * 2) AND rating * 2 BETWEEN 1 AND 10
  AND movie_id IN (SELECT movie_id FROM movies)
"""

STREAM_DEDUP_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
"""

STREAM_DAILY_RATINGS_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ratings GROUP BY 1
"""

STREAM_LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, max(rating) FILTER (WHERE rated_at = t) AS rating, t AS rated_at
FROM (SELECT *, max(rated_at) OVER (PARTITION BY user_id, movie_id) AS t FROM ratings)
GROUP BY user_id, movie_id, t
"""

STREAM_USER_SESSIONS_SQL = """
WITH o AS (
  SELECT user_id, movie_id, rated_at,
         CASE WHEN lag(rated_at) OVER w IS NULL
                OR rated_at - lag(rated_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM ratings WHERE rated_at IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY rated_at) AS sid FROM o
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM s GROUP BY user_id, sid
"""

STREAM_WEEKLY_TOP_MOVIES_SQL = """
WITH d AS (SELECT movie_id, CAST(floor(epoch(rated_at) / 86400) AS BIGINT) AS day FROM ratings),
w AS (SELECT day - unnest(range(0, 7)) AS ws, movie_id FROM d),
c AS (SELECT ws, movie_id, count(*) AS n FROM w GROUP BY ws, movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, movie_id) AS rk FROM c)
SELECT to_timestamp(ws * 86400) AS window_start, to_timestamp((ws + 7) * 86400) AS window_end,
       CAST(rk AS INTEGER) AS rank, movie_id, n AS n_ratings
FROM r WHERE rk <= 10
"""

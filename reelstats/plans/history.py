"""What was known before each rating, as training data for models that must not see the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.sources import tables

#: Microseconds of a span; the rows of a user or movie are ordered span by span.
SPAN = 3_600_000_000
#: Rows of a user or movie that are ordered as a whole.
ORDERED_AT_ONCE = 100_000


def with_history(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """``ratings`` with ``<name>_n`` and ``<name>_mean``: number and mean of the earlier ratings of the same ``key``.

    A row is earlier if its time is strictly before; null ratings don't count. Rows without a key or a
    time have no history and belong to none. Of a key with many rows only those of the same hour are ordered
    by one task. Its earlier hours come in as running totals, so that a movie with a large part of the log is
    spread over many tasks; other keys need no totals.
    """
    at = F.unix_micros("rated_at")
    many = ratings.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    many = many.where(F.col("_rows") > ORDERED_AT_ONCE).select(key, F.lit(True).alias("_many"))
    rows = ratings.join(F.broadcast(many), key, "left").withColumn("_at", at)
    span = F.when(F.col("_many") | F.col(key).isNull(), F.floor(F.col("_at") / SPAN)).when(F.col("_at").isNotNull(), 0)
    rows = rows.withColumn("_span", span)
    spans = rows.where("_many and _span is not null").groupBy(key, "_span")
    spans = spans.agg(F.count("rating").alias("_n"), F.sum("rating").alias("_sum"))
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(key, "_span", F.sum("_n").over(before).alias("_n"), F.sum("_sum").over(before).alias("_sum"))

    within = Window.partitionBy(key, "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.drop("_many").withColumn("_own_n", F.count("rating").over(within)).withColumn("_own_sum", F.sum("rating").over(within))
    rows = rows.join(spans, [key, "_span"], "left")
    known = F.col(key).isNotNull() & F.col("_at").isNotNull()
    n = F.when(known, F.coalesce("_n", F.lit(0)) + F.col("_own_n")).otherwise(0)
    total = F.coalesce("_sum", F.lit(0.0)) + F.coalesce("_own_sum", F.lit(0.0))
    rows = rows.withColumn(f"{name}_n", n.cast("long")).withColumn(f"{name}_mean", F.when(F.col(f"{name}_n") > 0, total / F.col(f"{name}_n")))
    return rows.select(*ratings.columns, f"{name}_n", f"{name}_mean")


def rating_history_features(ratings: DataFrame) -> DataFrame:
    """Every rating with the number and mean of all earlier ratings of its user and of its movie."""
    rows = ratings.select("user_id", "movie_id", "rating", "rated_at")
    return with_history(with_history(rows, "user_id", "user"), "movie_id", "movie")


RATING_HISTORY_FEATURES_SQL = """
WITH timed AS (SELECT *, epoch_us(rated_at) AS t, rated_at IS NULL AS timeless FROM ratings), counted AS (
  SELECT *, count(rating) OVER u AS un, avg(rating) OVER u AS um, count(rating) OVER m AS mn, avg(rating) OVER m AS mm
  FROM timed
  WINDOW u AS (PARTITION BY user_id, timeless ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         m AS (PARTITION BY movie_id, timeless ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT user_id, movie_id, rating, rated_at,
  CASE WHEN timeless OR user_id IS NULL THEN 0 ELSE un END AS user_n,
  CASE WHEN timeless OR user_id IS NULL THEN NULL ELSE um END AS user_mean,
  CASE WHEN timeless OR movie_id IS NULL THEN 0 ELSE mn END AS movie_n,
  CASE WHEN timeless OR movie_id IS NULL THEN NULL ELSE mm END AS movie_mean
FROM counted
"""


def rating_history_features_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_history_features(tables.ratings(spark, root))

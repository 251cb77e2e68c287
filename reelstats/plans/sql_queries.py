"""Jobs written in Spark SQL over named DataFrames.

The statements bind their tables as DataFrame parameters of ``spark.sql`` rather
than session-wide temporary views, so concurrent jobs cannot see each other's
tables. Catalyst plans them exactly like the DataFrame versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources import tables

# Per genre, the mean of the movies' mean ratings and the number of rated movies
# (one per bridge row), in Spark SQL.
GENRE_RATING_STATS_SPARK_SQL = """
SELECT g.genre, avg(m.mean_rating) AS mean_rating, count(*) AS total_movies
FROM (SELECT movie_id, avg(rating) AS mean_rating FROM {ratings} GROUP BY movie_id) m
JOIN {movie_genres} g ON m.movie_id = g.movie_id
GROUP BY g.genre
ORDER BY g.genre
"""

# Percentage of users whose mean rating is strictly above 3.0, in Spark SQL.
SHARE_OF_USERS_ABOVE_SPARK_SQL = """
SELECT try_divide(CAST(count_if(m > 3.0) AS DOUBLE), CAST(count(*) AS DOUBLE)) * 100.0 AS percentage
FROM (SELECT user_id, avg(rating) AS m FROM {ratings} WHERE user_id IS NOT NULL GROUP BY user_id)
"""


# All ratings of the 100-row genre sample, as a comma join with the key in WHERE;
# Catalyst turns it into an equi-join.
SAMPLE_RATINGS_COMMA_JOIN_SPARK_SQL = """
SELECT s.movie_id, s.genre, r.user_id, r.rating, r.rated_at
FROM (SELECT movie_id, genre FROM {movie_genres} ORDER BY movie_id, genre LIMIT 100) s, {ratings} r
WHERE s.movie_id = r.movie_id
"""


def run_sql(spark: SparkSession, statement: str, **named: DataFrame) -> DataFrame:
    """Run a Spark SQL statement whose ``{name}`` placeholders are the given DataFrames."""
    return spark.sql(statement, **named)


def genre_rating_stats_sql_job(spark: SparkSession, root: str) -> DataFrame:
    return run_sql(
        spark,
        GENRE_RATING_STATS_SPARK_SQL,
        ratings=tables.ratings(spark, root),
        movie_genres=tables.movie_genres(spark, root),
    )


def share_of_users_above_sql_job(spark: SparkSession, root: str) -> DataFrame:
    return run_sql(spark, SHARE_OF_USERS_ABOVE_SPARK_SQL, ratings=tables.ratings(spark, root))


def genre_sample_rating_join_sql_job(spark: SparkSession, root: str) -> DataFrame:
    return run_sql(
        spark,
        SAMPLE_RATINGS_COMMA_JOIN_SPARK_SQL,
        ratings=tables.ratings(spark, root),
        movie_genres=tables.movie_genres(spark, root),
    )

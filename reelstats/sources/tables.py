"""The three core tables, their fixed schemas and Parquet loaders.

``movies`` is the catalogue (a dimension, ids not guaranteed unique),
``movie_genres`` the many-to-many genre bridge and ``ratings`` the rating log,
the fact table. Every table is treated as a bag: no key is enforced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.sources.csv import read_csv_inferred

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("released", T.StringType()),
        T.StructField("extra", T.StringType()),
        T.StructField("cost", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("popularity", T.DoubleType()),
    ]
)

MOVIE_GENRES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("genre", T.StringType()),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("drop_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "movie_genres": MOVIE_GENRES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Scan a Parquet table; ``names`` renames its columns by position."""
    df = spark.read.parquet(path)
    return df.toDF(*names) if names else df


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from ``root`` with its fixed schema.

    The explicit schema keeps column types stable whatever the writer chose and
    lets the scan prune columns and push filters into the Parquet reader.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def open_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the known tables of ``root``, or any other by its path: ``.csv`` without a header, else Parquet."""
    if name in SCHEMAS:
        return load_table(spark, root, name)
    return read_csv_inferred(spark, name) if name.rstrip("/").endswith(".csv") else spark.read.parquet(name)


def movies(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "movies")


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "movie_genres")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "ratings")


def register_tables(**tables: DataFrame) -> None:
    """Name DataFrames as temporary views so SQL can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

"""Estimated takings of movies, learned from those whose takings are known."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import release_year
from reelstats.sources import tables

#: Numbers that the regression sees; a missing one is 0 and marked as missing.
NUMBERS = ("log_cost", "log_popularity", "no_popularity", "year", "no_year", "summary_length", "no_summary", "placeholder")


def _features(movies: DataFrame) -> DataFrame:
    """``movies`` with numbers and categories of each row, none of which depends on ``revenue``."""

    def known(value: Column, name: str) -> dict[str, Column]:
        return {name: F.coalesce(value, F.lit(0.0)), f"no_{name.removeprefix('log_').removesuffix('_length')}": value.isNull().cast("double")}

    year = release_year("released")
    return movies.withColumns(
        {
            "log_cost": F.log("cost"),
            "placeholder": (F.col("cost") < 1000).cast("double"),  # hand-typed budgets such as 1 or 100
            "budget": F.least(F.floor(F.log10("cost")), F.lit(10)).cast("string"),
            "stock_budget": F.when(F.col("cost") < 1000, F.col("cost").cast("string")).otherwise(""),
            "decade": F.coalesce(F.floor(year / 10).cast("string"), F.lit("")),
            **known(F.log1p(F.greatest("popularity", F.lit(0.0))), "log_popularity"),
            **known((year - 2000) / 10, "year"),
            **known(F.log1p(F.length("summary").cast("double")), "summary_length"),
        }
    )


def missing_revenue_estimates(movies: DataFrame) -> DataFrame:
    """Estimated takings of the catalogue rows with a known budget that aren't learned from.

    A revenue of 0 or null is unknown. A ridge regression on the logarithm of the takings learns from the known
    ones, but for a fifth of the ids, which are estimated like the unknown ones and show how good the
    estimates are. Returns ``movie_id``, ``cost``, ``revenue`` and ``est_revenue``; without any row to learn from
    the estimate is the budget.
    """
    used = movies.where(F.col("cost") > 0)
    learned = F.coalesce((F.col("revenue") > 0) & (F.pmod("movie_id", F.lit(5)) != 0), F.lit(False))
    rest = used.where(~learned)
    rows = _features(used.where(learned)).withColumn("log_revenue", F.log("revenue"))
    if rows.isEmpty():
        return rest.select("movie_id", "cost", "revenue", F.col("cost").cast("double").alias("est_revenue"))
    categories = FeatureHasher(inputCols=["budget", "stock_budget", "decade"], outputCol="categories", numFeatures=256)
    together = VectorAssembler(inputCols=[*NUMBERS, "categories"], outputCol="features")
    regression = LinearRegression(labelCol="log_revenue", predictionCol="log_estimate", regParam=0.01)
    model = Pipeline(stages=[categories, together, regression]).fit(rows)
    bounds = rows.agg(F.min("log_revenue"), F.max("log_revenue")).first()
    estimate = F.exp(F.greatest(F.lit(bounds[0]), F.least(F.lit(bounds[1]), F.col("log_estimate"))))
    return model.transform(_features(rest)).select("movie_id", "cost", "revenue", estimate.alias("est_revenue"))


def missing_revenue_estimates_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_revenue_estimates(tables.movies(spark, root))

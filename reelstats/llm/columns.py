"""Text functions as Spark columns: one Python function a document, fed in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table under a folder of Parquet tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def free_memory() -> None:
    """Give memory of past Arrow batches back to the system, which a task would otherwise keep for later ones."""
    pa.default_memory_pool().release_unused()


#: Characters of text that a function of several texts gets at once, or else one text.
AT_ONCE = 500_000


def per_text(schema: str, start: Callable[[], Callable[[str | None], tuple]]) -> Callable[[Column], Column]:
    """A column function that gives a struct of ``schema`` for each text.

    ``start`` runs once in each task and returns the function of a text; a null text arrives
    as None. Rows stay in their partition and keep all their other columns. The function counts
    as non-deterministic so that a filter on its result doesn't make Spark run it twice.
    """

    def start_many() -> Callable[[list[str | None]], list[tuple]]:
        of = start()
        return lambda texts: [of(text) for text in texts]

    return per_texts(schema, start_many)


def per_texts(schema: str, start: Callable[[], Callable[[list[str | None]], list[tuple]]]) -> Callable[[Column], Column]:
    """As ``per_text``, for a function of about ``AT_ONCE`` characters of texts that gives a tuple for each."""
    fields = T.StructType.fromDDL(schema).names

    def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = start()
        for column in series:
            texts = [text if isinstance(text, str) else None for text in column]
            rows, first, size = [], 0, 0
            for k, text in enumerate(texts, 1):
                size += len(text or "")
                if size >= AT_ONCE or k == len(texts):
                    rows += of(texts[first:k])
                    first, size = k, 0
            result = pd.DataFrame(rows, columns=fields, dtype=object)
            del column, texts, rows
            free_memory()
            yield result

    return F.pandas_udf(run, schema).asNondeterministic()


def per_row(schema: str, of: Callable[..., tuple]) -> Callable[..., Column]:
    """A column function that gives a struct of ``schema`` for the values of several columns in a row."""
    fields = T.StructType.fromDDL(schema).names

    def run(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([of(*row) for row in zip(*columns, strict=True)], columns=fields, dtype=object)

    return F.pandas_udf(run, schema).asNondeterministic()

"""Small document tables for the tests. All texts are made up."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, key string, id long"
LOWER = {k: k + 32 for k in range(65, 91)}


def table(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """Documents with extra columns whose names operators might use themselves; every third lacks all else."""
    rows = [
        (first_id + k, t, None if k % 3 == 2 else "en", None if k % 3 == 2 else f"s{k % 2}", len(t or ""), "x", "y", 7)
        for k, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def stored_texts() -> list[tuple[int, str | None]]:
    """Ids and texts of the odd and the smallest documents table."""
    import pyarrow.parquet as pq

    rows = {}
    for folder in ("sf0.001", "odd"):
        data = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"), columns=["doc_id", "text"])
        rows |= {len(rows) + k: x["text"] for k, x in enumerate(data.to_pylist())}
    return list(rows.items())


def plain_words(text: str | None, lower: bool = True) -> list[str]:
    """Words separated by white space."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER if lower else {}))


def letter_words(text: str | None) -> list[str]:
    """Lower-case words of digits, letters and anything outside ASCII."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


ODD = [None, "", " \n\t", "one", "é ü ß", "word " * 3000, "a" * 50_000, "Same text here, twice.", "Same text here, twice.", "\x00\x1c  x"]

"""Language identification with a string kernel.

Two texts are as alike as the share of byte runs of one to three bytes (the blended spectrum) that
occur in both. Each text is described by its likeness to a few landmark texts (the Nyström method),
and a ridge regression on that description tells each language from the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.llm.columns import documents, free_memory

#: Learned from at most so many documents of each language, of which so many are landmarks.
PER_LANGUAGE, LANDMARKS = 400, 40
#: Hash slots for byte runs, ridge penalty, texts to a matrix product.
SLOTS, RIDGE, BATCH = 1 << 14, 0.1, 64

UNKNOWN = "und"


def spectrum(text: str) -> np.ndarray:
    """Which slots hold a run of one to three bytes of the lower-cased text, scaled to length 1."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    present = np.zeros(SLOTS, dtype=np.float32)
    run = data
    present[run] = 1
    for n in (1, 2):
        run = run[:-1] * np.uint32(0x9E3779B1) + data[n:] + np.uint32(n)
        present[(run * np.uint32(0x85EBCA6B)) >> np.uint32(18)] = 1
    return present / np.sqrt(max(1.0, present.sum()))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class Model:
    """Landmark spectra and, for each language, a weight for the likeness to each landmark."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """A score for each text and language; about 1 for the right language and -1 for others."""
        return np.stack([spectrum(x) for x in texts]) @ self.landmarks.T @ self.weights


def fit(seen: np.ndarray, languages: list[str]) -> Model:
    """Learn from the spectra of labelled texts; the first ``LANDMARKS`` of each language are landmarks."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((0, SLOTS), np.float32), np.zeros((0, 0), np.float32))
    label = np.array([names.index(x) for x in languages])
    marks = seen[np.concatenate([np.flatnonzero(label == k)[:LANDMARKS] for k in range(len(names))])]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    useful = values > 1e-6 * values[-1]
    project = vectors[:, useful] / np.sqrt(values[useful])
    described = seen @ marks.T @ project
    share = 1.0 / np.bincount(label)[label]  # every language counts the same
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    solved = np.linalg.solve(
        (described.T * share) @ described + RIDGE / len(names) * np.eye(described.shape[1]) / 100, (described.T * share) @ target
    )
    return Model(names, marks, (project @ solved).astype(np.float32))


def sample(docs: DataFrame) -> DataFrame:
    """``lang, name, bits`` of at most ``PER_LANGUAGE`` documents of each language, chosen by a hash of their ids.

    The choice sees ids alone. These few go to the tasks, where each chosen text becomes the bits of its
    spectrum where it is: 2 KB, however long it is.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    own = F.struct(F.xxhash64("doc_id").alias("hash"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("_name"))
    chosen = known.select("lang", own.alias("_name")).withColumn("_n", order).where(F.col("_n") <= PER_LANGUAGE).drop("_n").distinct()

    @F.pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(spectrum(text) > 0).tobytes() for text in texts], dtype=object)

    found = known.select("lang", own.alias("_name"), "text").join(F.broadcast(chosen), ["lang", "_name"])
    return found.select("lang", F.col("_name.hash").alias("name"), bits("text").alias("bits"))


def train(docs: DataFrame) -> Model:
    """Fit a model on a bounded ``sample`` of labelled documents."""
    rows = sorted(sample(docs).collect(), key=lambda r: (r.name, r.lang, bytes(r.bits)))
    seen = np.array([np.unpackbits(np.frombuffer(r.bits, dtype=np.uint8)) for r in rows], dtype=np.float32).reshape(len(rows), SLOTS)
    return fit(seen / np.sqrt(np.maximum(1, seen.sum(axis=1, keepdims=True))), [r.lang for r in rows])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a struct column ``language`` of ``lang_pred`` and ``score`` (0 to 1).

    Only the text is used, all of it. A text that is null or has no letter gets "und" and score 0,
    and so does every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in series:
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            known = [k for k, text in enumerate(texts) if model.languages and has_letter(text)]
            for first in range(0, len(known), BATCH):
                rows = known[first : first + BATCH]
                found = model.scores([texts.iloc[k] for k in rows])
                names[rows] = np.array(model.languages, dtype=object)[found.argmax(axis=1)]
                scores[rows] = np.clip((found.max(axis=1) + 1) / 2, 0, 1)
            del texts
            free_memory()
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    column: Callable = F.pandas_udf(run, "lang_pred string, score double").asNondeterministic()
    return docs.withColumn("language", column(F.col("text")))


def held_out(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``: true for a fifth of the ids, which are never learned from."""
    return docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from labelled documents that are not held out."""
    docs = held_out(documents(spark, root).select("doc_id", "text", "lang"))
    return identify(docs, train(docs.where(~F.col("held_out")))).select("doc_id", "held_out", "language.*")

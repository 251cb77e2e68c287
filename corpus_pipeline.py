"""From raw documents to sharded training data, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents that it keeps, with the columns
of the documents table. The last one adds each document's shard. ``run`` writes every stage's result
as Parquet in the work folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import decontaminate, duplicates, languages, mixing, shards
from reelstats.llm.columns import documents
from reelstats.session import Materializer

SHARDS = 8
#: The least score of a document's language; below it, the text is less like any learned language than unlike.
RESEMBLES = 0.5
#: Percent of their runs of words that near duplicates share, of which one is kept.
SIMILAR = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with letters that resemble a learned language; all with letters if none could be learned."""
    model = languages.train(languages.held_out(docs).where(~F.col("held_out")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = languages.identify(docs.select(F.struct("*").alias("row"), "text"), model)
    return rows.where((F.col("language.lang_pred") != languages.UNKNOWN) & (F.col("language.score") >= RESEMBLES)).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return duplicates.drop_near_duplicates(docs, SIMILAR)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def draw_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return mixing.mix(docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang", "source")).where("drawn").select("row.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return shards.assign_shards(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", keep_clear_of_benchmark),
    ("mix", draw_mix),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The sharded documents that all stages keep."""
    docs, store = documents(spark, root), Materializer(spark, "corpus")
    for _, stage in STAGES:
        docs = store.save(stage(spark, docs, root))
        store.release(keep=1)
    return docs

"""Token counts with a cache: a text that was counted before, here or in an earlier run, isn't encoded again."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.columns import documents, per_texts
from reelstats.session import new_run_dir, path_exists

#: Words whose counts a Python process keeps at hand, also for its later tasks; up to twice as many for a while.
WORDS_KEPT = 300_000


def _library(name: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function that counts the tokens of texts, and whether white space only separates words."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], False
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [len(x.ids) for x in model.encode_batch_fast(texts, add_special_tokens=False)]

    return count, count([" ", "\t \n"]) == [0, 0] and count(["a b"]) == [sum(count(["a", "b"]))]


@lru_cache(maxsize=1)
def counter(name: str, content: bytes) -> Callable[[list[str | None]], list[int]]:
    """Counts the tokens of texts as the tokenizer's library does, without added special tokens.

    Where the tokenizer drops white space, no token spans it, and a text has as many tokens as its
    words together; each word is then encoded once and its count kept. When too many are kept, those that
    didn't occur since the last time are forgotten.
    """
    count, by_word = _library(name, content)
    if not by_word:
        return lambda texts: count([text or "" for text in texts])
    known: dict[bytes, int] = {}
    older: dict[bytes, int] = {}

    def of(texts: list[str | None]) -> list[int]:
        nonlocal known, older
        split = [(text or "").encode("utf-8", "replace").split() for text in texts]
        missing = set().union(*split).difference(known)
        known.update({w: older[w] for w in missing if w in older})
        new = [w for w in missing if w not in known]
        known.update(zip(new, count([w.decode() for w in new]), strict=True))
        totals = [sum(map(known.__getitem__, words)) for words in split]
        if len(known) > WORDS_KEPT:
            known, older = {}, known
        return totals

    return of


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole text; a null text has none.

    A column of that name is replaced.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file on the driver, which sends it to the
    tasks. ``cache`` is a folder in shared storage, made when missing. It keeps one count for each
    digest of a text and version of a tokenizer. Only texts without a count are encoded, equal ones
    once, and their counts added. Texts that differ in the kind of white space alone share a count
    where the tokenizer takes all white space for the same.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()[:16]
    text = F.coalesce("text", F.lit(""))
    if _library(tokenizer, content)[1]:
        text = F.regexp_replace(text, r"[\t-\r ]+", " ")
    digests = docs.drop("n_tokens").withColumn("_digest", F.unhex(F.sha2(text, 256)))
    shared = spark.sparkContext.broadcast(content)

    def stored() -> DataFrame:
        counts = spark.read.schema("_digest binary, n_tokens long, version string").parquet(cache)
        # two runs at the same time may both have added a text
        return counts.where(F.col("version") == version).groupBy("_digest").agg(F.max("n_tokens").alias("n_tokens"))

    misses = digests.select("_digest", "text").dropDuplicates(["_digest"])
    if path_exists(spark, cache):
        misses = misses.join(stored(), "_digest", "left_anti")

    def start() -> Callable[[list[str | None]], list[tuple]]:
        of = counter(tokenizer, shared.value)
        return lambda texts: [(n,) for n in of(texts)]

    counted = misses.select("_digest", per_texts("n long", start)(F.col("text"))["n"].alias("n_tokens"), F.lit(version).alias("version"))
    counted.write.mode("append").parquet(cache)
    return digests.join(stored(), "_digest").drop("_digest")


def token_counts_job(
    spark: SparkSession, root: str, tokenizer: str | None = None, cache: str | None = None, context: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``context`` tokens.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    Without ``cache``, a new one is started in the work folder.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, root).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counts = count_tokens(docs, path, cache or new_run_dir(spark, "token-counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))

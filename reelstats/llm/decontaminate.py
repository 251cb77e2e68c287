"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest hash of every few neighbouring runs of words. A text and a
benchmark item that share a long enough passage keep the same hash there. Spark joins the
fingerprints of both sides, and each pair is extended in both directions, word by word, to the shared
passage. A filter of fixed size keeps fingerprints that no item has out of the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.columns import documents
from reelstats.llm.words import ALPHANUMERIC, runs, word_names
from reelstats.session import Materializer

#: Words of a shared passage, and of the runs that are hashed.
WINDOW, RUN = 13, 6
#: Bits of the filter of the benchmark's fingerprints, a power of two.
FILTER_BITS = 2**26
#: Share of a document's words that must be hit.
SHARE = 0.05
#: Words before a fingerprint that a passage around it can reach; it reaches ``WINDOW`` words from its start on.
BEFORE = WINDOW - RUN
#: Fingerprints that a task passes on at once.
AT_ONCE = 50_000
_WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of any ``width`` neighbours."""
    if len(hashes) < width:
        return np.empty(0, dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def _around(words: np.ndarray, places: np.ndarray, blank: int) -> list[bytes]:
    """The names of the words around each place, with ``blank`` beyond the ends of the text."""
    padded = np.full(len(words) + BEFORE + WINDOW, blank, dtype=np.uint64)
    padded[BEFORE : BEFORE + len(words)] = words
    return [row.tobytes() for row in padded[places[:, None] + np.arange(BEFORE + WINDOW)]]


def _of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of benchmark items; one shorter than a window has a single one, of all its words."""
    for batch in batches:
        for item, text in zip(batch["item"], batch["text"], strict=True):
            words = word_names(text.as_py(), ALPHANUMERIC)
            if not len(words):
                continue
            least = min(WINDOW, len(words))
            hashes = runs(words, RUN if least == WINDOW else least)
            places = winnow(hashes, WINDOW - RUN + 1) if least == WINDOW else np.zeros(1, dtype=np.int64)
            columns = [pa.array(hashes[places].view(np.int64)), pa.array([least] * len(places), pa.int32())]
            columns += [pa.array(_around(words, places, 1), pa.binary()), pa.array([item.as_py()] * len(places), pa.string())]
            yield pa.record_batch(columns, ["name", "least", "around", "item"])


def _fingerprints(words: np.ndarray, lengths: list[int], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's fingerprints, and of all runs of ``lengths`` words, that pass the filter."""
    hashes = runs(words, RUN)
    kept = winnow(hashes, WINDOW - RUN + 1)
    every = [(kept, hashes[kept])]
    for n in lengths:
        hashes = runs(words, n)
        every.append((np.arange(len(hashes)), hashes))
    places, hashes = (np.concatenate(x) for x in zip(*every, strict=True))
    block = (hashes >> np.uint64(6)) & np.uint64(len(bits) - 1)
    passed = (bits[block.astype(np.int64)] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)
    return places[passed], hashes[passed]


def _of_texts(lengths: list[int], bits: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bits()
        for batch in batches:
            for digest, text in zip(batch["digest"], batch["text"], strict=True):
                words = word_names(text.as_py(), ALPHANUMERIC)
                places, hashes = _fingerprints(words, lengths, known)
                for first in range(0, len(places), AT_ONCE):
                    at = places[first : first + AT_ONCE]
                    columns = [pa.array([digest.as_py()] * len(at), pa.string()), pa.array(at)]
                    columns += [pa.array(hashes[first : first + AT_ONCE].view(np.int64)), pa.array(_around(words, at, 0), pa.binary())]
                    yield pa.record_batch(columns, ["digest", "at", "name", "own"])

    return run


def _extent(own: pd.Series, other: pd.Series) -> pd.DataFrame:
    """How many words before and from a common place on are equal."""
    sides = [np.frombuffer(b"".join(x), dtype=np.uint64).reshape(len(x), BEFORE + WINDOW) for x in (own, other)]
    same = sides[0] == sides[1]
    ways = {"before": same[:, :BEFORE][:, ::-1], "after": same[:, BEFORE:]}
    return pd.DataFrame({k: np.logical_and.accumulate(way, axis=1).sum(axis=1).astype(np.int32) for k, way in ways.items()})


def _filter(names: DataFrame) -> np.ndarray:
    """A bit for each of ``FILTER_BITS`` remainders of the names; tasks bring them together in words of 64."""
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    block = F.shiftrightunsigned("name", 6).bitwiseAND(F.lit(len(bits) - 1))
    bit = F.expr("shiftleft(1L, cast(name & 63 as int))")
    rows = names.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def shared_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows ``digest, n_hit, n_items, items_sha256`` of the texts, by MD5 digest, that share a passage with an item."""
    store = Materializer(docs.sparkSession, "benchmark")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    items = items.mapInArrow(_of_items, "name long, least int, around binary, item string")
    items = store.save(items.withColumn("place", F.xxhash64("name", "least", "around")))
    lengths = sorted(row.least for row in items.where(F.col("least") < WINDOW).select("least").distinct().collect())
    bits = docs.sparkSession.sparkContext.broadcast(_filter(items))

    texts = docs.where("text is not null").select(F.md5("text").alias("digest"), "text")
    own = texts.mapInArrow(_of_texts(lengths, lambda: bits.value), "digest string, at long, name long, own binary")
    places = items.select("name", "least", "around", "place").distinct()
    extent = F.pandas_udf(_extent, "before int, after int")
    met = own.join(places, "name").select("digest", "at", "least", "place", extent("own", "around").alias("x"))
    met = met.where(F.col("x.before") + F.col("x.after") >= F.col("least"))
    span = F.struct((F.col("at") - F.col("x.before")).alias("start"), (F.col("at") + F.col("x.after")).alias("end"))
    met = store.save(met.select("digest", "place", span.alias("span")))

    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reached"))
    covered = F.aggregate(
        F.array_sort("spans"),
        none,
        lambda x, s: F.struct(
            (x["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], x["reached"]))).alias("n"),
            F.greatest(x["reached"], s["end"]).alias("reached"),
        ),
        lambda x: x["n"],
    )
    hits = met.groupBy("digest").agg(F.collect_set("span").alias("spans")).select("digest", covered.alias("n_hit"))
    pairs = met.select("digest", "place").distinct().join(items.select("place", "item").distinct(), "place")
    names = pairs.groupBy("digest").agg(F.sort_array(F.collect_set("item")).alias("items"))
    names = names.select("digest", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    found = store.save(hits.join(names, "digest"))
    store.release(keep=1)
    return found


def check(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``overlap``.

    Fields: ``n_words``; ``n_hit``, words inside a passage of at least ``WINDOW`` words of an item, or
    inside a whole shorter item; ``n_items`` and ``items_sha256``, the items met; ``contaminated``, at
    least a ``SHARE`` of the words hit. Null or wordless texts and items match nothing; items
    with equal ids count once. Equal texts get equal results, so ids may be missing or come twice.
    """
    found = shared_passages(docs, benchmark).select(F.col("digest").alias("_digest"), F.struct("*").alias("_found"))
    rows = docs.join(found, F.md5(docs["text"]) == found["_digest"], "left")
    n_words, n_hit = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long"), F.coalesce("_found.n_hit", F.lit(0).cast("long"))
    overlap = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("_found.n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("_found.items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= SHARE * n_words - 1e-9)).alias("contaminated"),
    )
    return rows.withColumn("overlap", overlap).drop("_digest", "_found")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that are not contaminated by ``benchmark``."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return check(rows, benchmark).where(~F.col("overlap.contaminated")).select("row.*")


def benchmark_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return check(documents(spark, root).select("doc_id", "text"), benchmark).select("doc_id", "overlap.*")

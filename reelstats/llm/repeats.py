"""Long repeats across documents, found by recompression.

Words get 64-bit names. In each round, every pair of neighbouring symbols whose first belongs to one
half of all names and whose second to the other becomes one symbol, named by the two. Runs of one
repeated word are named first. Names depend on what they stand for alone, so a passage turns into the same
symbols in every document, but for a few near its ends that its surroundings can change. After the
last round a symbol covers about eight words.

A window can only repeat elsewhere if all symbols that it determines do. Spark finds the symbols
that several documents share; the few windows without any other symbol are then compared themselves.
Two windows count as equal if their 128-bit names are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.columns import documents, per_row, per_texts
from reelstats.llm.words import NOT_SPACE, bounds, mix, names, runs
from reelstats.session import Materializer

#: Words of a window, and rounds of pairing.
WINDOW, ROUNDS = 50, 7
_ODD = np.uint64(0x9E3779B97F4A7C15)


def symbols(words: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the last round's symbols and the range of words that determines each.

    ``gaps`` are positions between documents, at both ends too, that join with nothing. What depends
    on a gap has a range of boundless size: more text could change it.
    """
    size = len(words)
    gap = np.zeros(size, dtype=bool)
    gap[gaps] = True
    starts = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | gap[1:] | gap[:-1]]))
    lengths = np.diff(starts, append=size)
    gap, name = gap[starts], words[starts]
    name = np.where(lengths > 1, mix(name + lengths.astype(np.uint64) * _ODD), name)
    low = np.where(gap, -(2**40), starts - 1)  # only its neighbours tell how long a run is, and a single word is one
    high = np.where(gap, 2**40, starts + lengths + 1)
    for k in range(ROUNDS):
        first = (name * (_ODD + np.uint64(2 * k)) >> np.uint64(63)).astype(bool) & ~gap
        joins = np.flatnonzero(first[:-1] & ~(first | gap)[1:])
        # a symbol left alone depends on the neighbour that it might have joined
        new_low, new_high = low.copy(), high.copy()
        np.minimum(low[1:], low[:-1], out=new_low[1:], where=~first[1:])
        np.maximum(high[:-1], high[1:], out=new_high[:-1], where=first[:-1])
        new_low[joins] = np.minimum(low[joins], low[joins + 1])
        name[joins] = mix(name[joins] * _ODD + name[joins + 1])
        kept = np.ones(len(name), dtype=bool)
        kept[joins + 1] = False
        name, low, high, gap = name[kept], new_low[kept], new_high[kept], gap[kept]
    return name, low, high


def _named(text: str | None) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    data = (text or "").encode("utf-8", "replace")
    starts, ends = bounds(data, NOT_SPACE)
    return data, starts, ends, names(data, starts, ends)


def _without_range(low: np.ndarray, high: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` windows, by start, hold none of the given ranges."""
    first, last = np.maximum(high - WINDOW, 0), np.minimum(low, count - 1)
    held = first <= last
    steps = np.bincount(first[held], minlength=count + 1) - np.bincount(last[held] + 1, minlength=count + 1)
    return np.cumsum(steps[:count]) == 0


def _marks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of several texts with their ranges, so that every window holds one.

    Where a window holds none, it is a symbol itself. Also returns all windows' names, which of them lie
    in one text, and the gap before each text.
    """
    every = [_named(text)[3] for text in texts]
    gaps = np.cumsum([0, *(len(words) + 1 for words in every)])
    joined = np.concatenate([x for words in every for x in (np.zeros(1, np.uint64), words)] + [np.zeros(1, np.uint64)])
    whole = runs(joined, WINDOW)
    name, low, high = symbols(joined, gaps)
    inside = high - low <= WINDOW
    name, low, high = name[inside], low[inside], high[inside]
    proper = _without_range(gaps, gaps + 1, len(whole)) if len(whole) else np.zeros(0, bool)
    bare = np.flatnonzero(proper & _without_range(low, high, len(whole))) if len(whole) else np.zeros(0, np.int64)
    name, low, high = np.concatenate([name, whole[bare]]), np.concatenate([low, bare]), np.concatenate([high, bare + WINDOW])
    return name >> np.uint64(16), low, high, whole, proper, gaps  # names alike by chance only cost a comparison


def marks(texts: list[str | None]) -> list[tuple[np.ndarray]]:
    """Distinct symbols of each text; none for one that is shorter than a window."""
    name, low, _, _, _, gaps = _marks(texts)
    order = np.argsort(low, kind="stable")
    parts = np.split(name[order], np.searchsorted(low[order], gaps[1:-1]))
    long = np.diff(gaps) > WINDOW
    return [(np.unique(part if enough else part[:0]).view(np.int64),) for part, enough in zip(parts, long, strict=True)]


def windows(text: str, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and 128-bit name, in two halves, of each window whose symbols are all ``shared``."""
    name, low, high, whole, proper, _ = _marks([text])
    alone = ~np.isin(name, np.asarray(shared, dtype=np.int64).view(np.uint64))
    at = np.flatnonzero(proper & _without_range(low[alone], high[alone], len(whole)))
    second = runs(mix(_named(text)[3] ^ _ODD), WINDOW)
    return at - 1, whole[at].view(np.int64), second[at - 1].view(np.int64)


def without(text: str | None, removed: np.ndarray | None) -> tuple[int, int, str]:
    """Words of a text, words covered by the windows that start at ``removed``, and the rest joined by spaces."""
    if removed is None:
        words = (text or "").encode("utf-8", "replace").split()
        return len(words), 0, b" ".join(words).decode()
    data, starts, ends, _ = _named(text)
    steps = np.zeros(len(starts) + 1, dtype=np.int64)
    at = np.unique(np.asarray(removed, dtype=np.int64))
    steps[at] += 1
    steps[at + WINDOW] -= 1
    kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
    return len(starts), len(starts) - len(kept), b" ".join(data[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True)).decode()


def copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose whole text also belongs to a document with a smaller id."""
    texts = docs.select("doc_id", F.md5("text").alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return texts.join(first, "digest").where("doc_id > first").select("doc_id").distinct()


def repeated_windows(docs: DataFrame, copied: DataFrame) -> DataFrame:
    """``doc_id, text, removed`` of documents with windows that also start in a document of a smaller id.

    ``removed`` holds the first word of each such window. The ``copied`` documents are left out: all
    their windows are in the first of the copies.
    """
    store = Materializer(docs.sparkSession, "repeats")
    own = per_texts("marks array<long>", lambda: marks)(F.col("text"))["marks"]
    marked = docs.select("doc_id", own.alias("marks")).join(copied, "doc_id", "left_anti")
    marked = store.save(marked.select("doc_id", F.explode("marks").alias("mark")))
    spread = marked.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # Spark splits a very common key only where both sides of a join are read as they were written
    spread = store.save(spread.select("mark"))
    shared = store.save(marked.join(spread, "mark").groupBy("doc_id").agg(F.collect_list("mark").alias("shared")))
    store.release(keep=1)

    of_text = per_row("at array<int>, window array<long>, second array<long>", windows)("text", "shared")
    texts = docs.select("doc_id", "text").join(shared, "doc_id").select("doc_id", "text", of_text.alias("x"))
    texts = store.save(texts.select("doc_id", "text", "x.*").where(F.size("at") > 0))
    found = texts.select("doc_id", F.inline(F.arrays_zip("at", "window", "second")))
    first = found.groupBy("window", "second").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    first = store.save(first.select("window", "second", "first"))
    later = found.join(first, ["window", "second"]).where("doc_id > first").groupBy("doc_id").agg(F.collect_list("at").alias("removed"))
    removed = store.save(texts.select("doc_id", "text").join(later, "doc_id"))
    store.release(keep=1)
    return removed


def strip_repeats(docs: DataFrame) -> DataFrame:
    """One row a document: ``doc_id, n_words, n_removed, kept_sha256``.

    A word is removed if any ``WINDOW`` consecutive words around it also stand in a document with a
    smaller id. What is kept is judged on the input, joined by single spaces and digested as UTF-8.
    A null text has no words. ``doc_id`` tells documents apart: a row that comes twice gives two equal rows, and rows
    without an id lose nothing.
    """
    store = Materializer(docs.sparkSession, "copies")
    copied = store.save(copies(docs))

    def stripped(rows: DataFrame) -> DataFrame:
        rest = per_row("n_words long, n_removed long, kept string", without)("text", "removed")
        return rows.select("doc_id", rest.alias("x")).select("doc_id", "x.n_words", "x.n_removed", F.sha2("x.kept", 256).alias("kept_sha256"))

    changed = stripped(repeated_windows(docs, copied))
    changed = changed.groupBy("doc_id").agg(F.max(F.struct("n_removed", "kept_sha256")).alias("changed"))
    every = stripped(docs.select("doc_id", "text", F.lit(None).cast("array<int>").alias("removed")))
    whole = F.struct(F.col("n_words").alias("n_removed"), F.sha2(F.lit(""), 256).alias("kept_sha256"))
    gone = F.when(F.col("copied") & (F.col("n_words") >= WINDOW), whole)
    joined = every.join(changed, "doc_id", "left").join(copied.withColumn("copied", F.lit(True)), "doc_id", "left")
    final = F.coalesce(gone, F.col("changed"), F.struct("n_removed", "kept_sha256"))
    return joined.select("doc_id", "n_words", final.alias("final")).select("doc_id", "n_words", "final.*")


def repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    return strip_repeats(documents(spark, root))

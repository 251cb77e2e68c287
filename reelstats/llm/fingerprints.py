"""Document fingerprints by locally consistent parsing.

A text's bytes are cut into phrases where a label, made by deterministic coin tossing from nearby
bytes alone, is a local maximum. Phrases get names, and the sequence of names is cut again. Equal
passages are thus cut and named alike wherever they stand, except near their ends. A fingerprint
keeps the smallest phrase names of the upper levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.columns import documents, per_text
from reelstats.llm.words import mix, names

#: Levels of phrases; the names of the last two are candidates. Names kept in a fingerprint.
LEVELS, KEPT = 3, 32

_ONE = np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _toss() -> np.ndarray:
    """A label for each pair of small numbers: the lowest bit in which they differ, and the second's value there.

    Labels of neighbouring pairs differ where the numbers do. Equal numbers get 0.
    """
    before, after = np.arange(256)[:, None], np.arange(256)[None, :]
    lowest = (before ^ after) & -(before ^ after)
    place = np.bitwise_count(np.maximum(lowest, 1) - 1)
    return np.where(lowest > 0, 2 * place + ((after & lowest) > 0) + 1, 0).astype(np.uint8)


_LABEL = _toss().ravel()


def _cuts(labels: np.ndarray, rounds: int) -> np.ndarray:
    """Where phrases begin: at 0 and wherever the label after some rounds of tossing is a local maximum."""
    shorter = len(labels)
    for _ in range(rounds):
        labels = _LABEL[(labels[:-1].astype(np.uint16) << np.uint16(8)) | labels[1:]]
    shorter -= len(labels)
    peaks = np.flatnonzero((labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])) + 1 + shorter
    return np.concatenate([[0], peaks])


def phrases(symbols: np.ndarray) -> np.ndarray:
    """Names of the phrases of a sequence of 64-bit symbols; a run of equal ones stays in one phrase."""
    different = symbols[1:] ^ symbols[:-1]
    lowest = different & (~different + _ONE)
    labels = np.bitwise_count(lowest - _ONE) * np.uint8(2) + ((symbols[1:] & lowest) > 0)
    cuts = _cuts(labels, 2)
    cuts[1:] += 1
    inside = np.arange(len(symbols)) - np.repeat(cuts, np.diff(cuts, append=len(symbols)))
    return mix(np.add.reduceat(mix(symbols + (inside.astype(np.uint64) + _ONE) * _STEP), cuts))


def fingerprint(text: str | None) -> str:
    """The smallest phrase names of a text, 8 hexadecimal digits each; empty for no text."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return ""
    starts = _cuts(np.frombuffer(data, dtype=np.uint8), 2)
    levels = [names(data, starts, np.append(starts[1:], len(data)))]
    while len(levels) < LEVELS:
        levels.append(phrases(levels[-1]))
    smallest = np.unique(np.concatenate(levels[-2:]) >> np.uint64(32))[:KEPT]
    return smallest.astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of phrases that two texts have in common, from their fingerprints."""
    a, b = ({x[k : k + 8] for k in range(0, len(x), 8)} for x in (one, other))
    smallest = sorted(a | b)[:KEPT]
    return sum(x in a and x in b for x in smallest) / len(smallest) if smallest else 1.0


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


#: A missing id comes after all others.
LOWEST = -(2**63)
RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next of its group; the last of a group is only compared with."""
    last = None
    for batch in batches:
        out = []
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            group, guest, doc_id, text, own = row
            if last and last[0] == group and not last[1]:
                changed = edited(last[3], text)
                print_of = fingerprint(changed)
                digest = hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest()
                out.append((last[2], len(last[3]), digest, last[4], print_of, likeness(last[4], print_of), likeness(last[4], own)))
            last = row
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out, strict=True) if out else [[]] * 7, RESULT, strict=True)], schema=RESULT)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    In descending order of ``doc_id``, the second half of each text is replaced by the beginning of
    the next one, and the last is followed by the first. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint``, ``near_edited`` and ``near_next`` (0 to 1): the likeness of a
    text's fingerprint to those of its edited copy and of the next text. A null text counts as
    empty, and a null id as lower than all others; two empty texts are wholly alike.

    Texts are shuffled once, into groups of neighbouring ids. A group's first text also goes to the
    group before it, whose last text needs it.
    """
    spark = docs.sparkSession
    count = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*[F.lit(k / count) for k in range(count + 1)])
    ids = F.coalesce("doc_id", F.lit(LOWEST))
    firsts = docs.agg(F.percentile_approx(ids, steps, F.lit(100 * count)), F.max(ids)).first()
    splits = np.unique(np.array([*(firsts[0] or []), *([] if firsts[1] is None else [firsts[1]])], dtype=np.int64))

    def start():
        return lambda text: (text or "", fingerprint(text))

    made = docs.select("doc_id", per_text("text string, print string", start)(F.col("text")).alias("made"))
    return _grouped(made.select("doc_id", "made.*"), splits).mapInArrow(_compare, _ddl(RESULT))


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.float64(): "double", pa.string(): "string"}
    return ", ".join(f"{field.name} {kinds[field.type]}" for field in schema)


def _grouped(made: DataFrame, splits: np.ndarray) -> DataFrame:
    """Rows by group and descending id; ``splits`` are ids, each the highest of its group."""
    @F.pandas_udf("array<struct<group: int, guest: boolean>>")
    def groups(ids: pd.Series) -> pd.Series:
        known = ids.to_numpy()
        own = np.searchsorted(splits, known)
        first = (own < len(splits)) & (splits[np.minimum(own, len(splits) - 1)] == known) if len(splits) else own < 0
        return pd.Series([[{"group": k, "guest": False}] + [{"group": (k + 1) % len(splits), "guest": True}] * bool(f) for k, f in zip(own.tolist(), first.tolist())])

    dealt = made.select(F.explode(groups(F.coalesce("doc_id", F.lit(LOWEST)))).alias("to"), "doc_id", "text", "print").select("to.*", "doc_id", "text", "print")
    return dealt.repartition("group").sortWithinPartitions("group", "guest", F.desc_nulls_last("doc_id"), "text")


def fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and its edited copy."""
    return fingerprint_edits(documents(spark, root).select("doc_id", "text"))

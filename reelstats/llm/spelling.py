"""Spelling variants: words that are one letter away from a much more frequent word.

Possible neighbours are generated, not searched for: every letter of a word is left out or replaced in
turn. Blocked Bloom filters of the vocabulary, one for each word length, tell at once which results can
be words. Only those few are shuffled, to an exact join with the vocabulary.

A word's name is the sum of a random number for each letter and position, so the names of all its edits
follow from its own without building them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.columns import documents
from reelstats.llm.words import mix
from reelstats.session import Materializer

#: Letters and occurrences of a word at least, and how many times as frequent its form must be.
LETTERS, OCCURRENCES, TIMES = 6, 5, 5
#: One in so many words of a document, chosen by a checksum, loses a letter.
SLIP = 199
#: Distinct words that a task counts before it passes them on.
HELD = 300_000
#: Bits of a filter for each word, and bytes of filters that are sent to the tasks at once.
BITS, FILTER_BYTES = 16, 32_000_000
#: Words whose edits are made at once.
AT_ONCE = 20_000

#: Letters of words, A-Z in lower case; every other byte of Latin-1 text parts words.
_LETTER = bytes(b if 97 <= b < 123 or b >= 192 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def words_with_slips(doc: object, text: str) -> Counter[bytes]:
    """How often each word of at least ``LETTERS`` letters occurs in a text, as Latin-1 bytes.

    A word whose checksum with the document's id ``SLIP`` divides has lost the letter that the checksum names.
    """
    start = zlib.crc32(f"{'' if doc is None else doc}:".encode())
    found: Counter[bytes] = Counter()
    for word, n in Counter(text.encode("latin-1", "replace").translate(_LETTER).split()).items():
        if len(word) >= LETTERS:
            check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
            if check % SLIP == 0:
                at = check % len(word)
                word = word[:at] + word[at + 1 :]
                if len(word) < LETTERS:
                    continue
            found[word] += n
    return found


def vocabulary(docs: DataFrame) -> DataFrame:
    """Rows ``word, n, name`` of the words that occur at least ``OCCURRENCES`` times in all texts."""

    def packed(counts: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.record_batch([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                held.update(words_with_slips(doc.as_py(), text.as_py()))
                if len(held) > HELD:
                    yield packed(held)
                    held.clear()
        yield packed(held)

    def with_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.zeros(len(batch), dtype=np.int64)
            for rows, letters in by_length(batch["word"].to_pylist()):
                names[rows] = sum((_table(k)[letters[:, k]] for k in range(letters.shape[1])), np.uint64(0)).view(np.int64)
            yield batch.append_column("name", pa.array(names))

    words = docs.where("text is not null").select("doc_id", "text").mapInArrow(count, "word string, n long")
    words = words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES)
    return words.mapInArrow(with_names, "word string, n long, name long")


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of one length, at most ``AT_ONCE``, with their letters, a row for each word."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, min(AT_ONCE, 10 * AT_ONCE // int(length)))
        for first in range(0, len(rows), step):
            some = rows[first : first + step]
            letters = "".join(words[k] for k in some).encode("latin-1")
            yield some, np.frombuffer(letters, dtype=np.uint8).reshape(len(some), length)


def _table(position: int) -> np.ndarray:
    """The random number of each letter at a position."""
    return mix(np.arange(256, dtype=np.uint64) + np.uint64(256 * position + 1))


class Filters:
    """Blocked Bloom filters for words of each length.

    A block is four numbers of 64 bits. A word sets one bit in each of their eight halves.
    """

    def __init__(self, sizes: dict[int, int], part: int, parts: int):
        self.part, self.parts = part, parts
        self.blocks = {length: max(1, -(-n * BITS // (256 * parts))) for length, n in sizes.items()}
        self.first, total = {}, 0
        for length, n in self.blocks.items():
            self.first[length], total = total, total + n
        self.bits = np.zeros((total, 4), dtype=np.uint64)

    def fill(self, words: DataFrame) -> Filters:
        """Set the bits of all ``words`` of this part; tasks bring the bits of a block together."""
        spark = words.sparkSession
        places = spark.createDataFrame([(k, self.first[k], n) for k, n in self.blocks.items()], "length int, first long, blocks long")
        own = words.where(F.pmod("name", F.lit(self.parts)) == self.part).select("name", F.length("word").alias("length"))
        block = F.expr("first + pmod(shiftrightunsigned(name, 40), blocks)")

        def half(k: int) -> str:
            return f"shiftleft(1L, cast({32 * (k % 2)} + (shiftright(name, {5 * k}) & 31) as int))"

        bits = [F.bit_or(F.expr(f"{half(2 * k)} | {half(2 * k + 1)}")).alias(f"b{k}") for k in range(4)]
        table = own.join(F.broadcast(places), "length").groupBy(block.alias("block")).agg(*bits).toArrow()
        rows = table["block"].to_numpy()
        for k in range(4):
            self.bits[rows, k] = table[f"b{k}"].to_numpy().view(np.uint64)
        return self

    def may_hold(self, length: int, names: np.ndarray) -> np.ndarray:
        """Positions of the names that can be words of this part and length."""
        if length not in self.blocks:
            return np.empty(0, dtype=np.int64)
        live = np.arange(len(names))
        if self.parts > 1:
            live = np.flatnonzero(names.view(np.int64) % self.parts == self.part)
        low, one = np.uint64(31), np.uint64(1)
        for k in range(4):
            some = names[live]
            block = self.first[length] + ((some >> np.uint64(40)) % np.uint64(self.blocks[length])).astype(np.int64)
            wanted = one << ((some >> np.uint64(10 * k)) & low) | one << (np.uint64(32) + ((some >> np.uint64(10 * k + 5)) & low))
            live = live[self.bits[block, k] & wanted == wanted]
        return live


def edits(letters: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``letters`` and names of their edits that can be words.

    A letter is left out or replaced by a later one of the ``alphabet``: every pair of near words is
    thus met from one side only.
    """
    count, length = letters.shape
    name, without = np.zeros(count, dtype=np.uint64), np.zeros(count, dtype=np.uint64)
    for k in range(length):
        name += _table(k)[letters[:, k]]
        if k:
            without += _table(k - 1)[letters[:, k]]
    for k in range(length):
        table, own = _table(k), letters[:, k]
        first_of_run = np.flatnonzero(own != letters[:, k - 1]) if k else np.arange(count)
        found = filters.may_hold(length - 1, without[first_of_run])
        yield first_of_run[found], without[first_of_run][found]
        if k + 1 < length:
            without = without + table[own] - table[letters[:, k + 1]]
        rows, columns = np.nonzero(alphabet[None, :] > own[:, None])
        names = (name - table[own])[rows] + table[alphabet][columns]
        found = filters.may_hold(length, names)
        yield rows[found], names[found]


def near_words(words: DataFrame, store: Materializer, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Rows ``word, n, other, other_n`` of all words exactly one edit apart, in both directions.

    ``words`` has ``word, n, name`` and is a stored table. More words than filters of ``filter_bytes``
    can hold are probed in several rounds, a part of the words in each.
    """
    spark = words.sparkSession
    sizes = {r.length: r.n for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''").distinct()
    alphabet = np.array(sorted(ord(r.letter) for r in letters.collect()), dtype=np.uint8)  # 90 at most
    parts = max(1, -(-sum(sizes.values()) * BITS // (8 * filter_bytes)))
    met = []
    for part in range(parts):
        shared = spark.sparkContext.broadcast(Filters(sizes, part, parts).fill(words))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = batch["name"].to_numpy()
                for rows, some in by_length(batch["word"].to_pylist()):
                    for found, others in edits(some, alphabet, shared.value):
                        if len(found):
                            yield pa.record_batch([pa.array(names[rows[found]]), pa.array(others.view(np.int64))], ["a", "b"])

        met.append(store.save(words.select("word", "name").mapInArrow(probe, "a long, b long")))
        shared.destroy()
    pairs = met[0]
    for more in met[1:]:
        pairs = pairs.union(more)
    one, two = (words.select(F.col("name").alias(x), F.col("word").alias(f"word_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = pairs.join(two, "b").join(one, "a").where(F.levenshtein("word_a", "word_b", 1) == 1)
    sides = F.array(*[F.struct(*[F.col(c).alias(to) for c, to in zip(side, ("word", "n", "other", "other_n"), strict=True)]) for side in (("word_a", "n_a", "word_b", "n_b"), ("word_b", "n_b", "word_a", "n_a"))])
    return pairs.select(F.explode(sides).alias("x")).select("x.*").distinct()


def last_forms(forms: DataFrame, store: Materializer) -> DataFrame:
    """Rows ``word, root``: where the chain of ``word, form`` ends. Each round doubles the steps taken."""
    roots = store.save(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = store.save(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of all texts with the more frequent word that each may be a variant of.

    Columns: ``word``; ``form``, its most frequent near word (the first in code-point order if equal) if
    that is at least ``TIMES`` as frequent, else null; ``root``, the last of the chain of forms, the word
    itself if it has none; ``n`` occurrences; ``n_near`` near words; ``form_n``. Words are runs of the
    letters A-Z and those from À to ÿ; only A-Z are lower-cased. Null texts have none, and a null id
    counts as an empty one. Every row counts, also one that comes twice.
    """
    store = Materializer(docs.sparkSession, "spelling")
    words = store.save(vocabulary(docs))
    near = near_words(words, store)
    best = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    chosen = -F.col("best.n") >= TIMES * F.col("n")
    best = store.save(best.select("word", "n_near", F.when(chosen, F.col("best.other")).alias("form"), F.when(chosen, -F.col("best.n")).alias("form_n")))
    roots = last_forms(best.where("form is not null"), store)
    result = words.select("word", "n").join(best, "word", "left").join(roots, "word", "left")
    result = store.save(result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
    store.release(keep=1)
    return result


def spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of all documents and the forms that they may be misspelt from."""
    return spelling_variants(documents(spark, root))

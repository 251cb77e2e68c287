"""Near duplicates, repeats, shards, mixing, languages, fingerprints and the pipeline."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from reelstats.llm import duplicates, fingerprints, languages, mixing, repeats, shards
from reelstats.session import Materializer
from tests.llm.helpers import ODD, plain_words, table


def prose(rng: random.Random, size: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(size)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Unrelated texts, edited copies of one text in great number, chains of edits, shared passages, odd texts."""
    rng = random.Random(11)
    passage, base = prose(rng, 70), prose(rng, 300)
    out: list[str | None] = [" ".join(prose(rng, rng.randint(1, 200))) for _ in range(40)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(300)] = "edit" + str(rng.randrange(10**6))
        out.append(" ".join(copy))
    for k in range(12):
        base[20 * k] = "step"
        out.append(" ".join(base))
    out += [" ".join([*prose(rng, rng.randint(0, 90)), *passage[rng.randint(0, 15) :], *prose(rng, 20)]) for _ in range(25)]
    return out + ODD + ODD


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = plain_words(text)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))

    def find(x: int) -> int:
        return x if root[x] == x else find(root[x])

    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = {r[0]: tuple(r)[1:] for r in duplicates.near_duplicates(table(spark, texts)).collect()}
    assert found == {k: (len(s), find(k), find(k) == k) for k, s in enumerate(sets)}
    docs = table(spark, ODD)
    assert duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_similar_letters_are_found_among_many_from_one_template(spark):
    rng = random.Random(5)
    template, letters = prose(rng, 454), []
    for _ in range(150):  # letters of a pair share 464 of 536 runs of five words, others 450 of 550
        shared = prose(rng, 14)
        letters += [" ".join([*template, *shared, *prose(rng, 36)]) for _ in range(2)]
    letters += [" ".join([*template, *prose(rng, 50)]) for _ in range(500)]
    found = {r.doc_id: r.component_id for r in duplicates.near_duplicates(table(spark, letters)).collect()}
    assert found == {k: k - k % 2 if k < 300 else k for k in range(800)}


def test_pairs_of_letters_just_below_the_limit_grow_with_their_number(spark):
    rng = random.Random(7)
    template, counts = prose(rng, 200), []
    for size in (200, 800):
        letters = []
        for _ in range(size):  # three words of each are changed: 166 of 226 runs are common to most pairs
            copy = list(template)
            for at in rng.sample(range(200), 3):
                copy[at] = prose(rng, 1)[0]
            letters.append(" ".join(copy))
        docs, store = table(spark, letters), Materializer(spark, "test-letters")
        described = duplicates.per_text("n_shingles long, name binary, sketch array<long>", lambda: duplicates._sketch)
        sets = store.save(docs.select(docs.doc_id.alias("id"), described(docs.text).alias("x")).select("id", "x.*"))
        lists = duplicates.inverted_lists(sets, 85, store)
        whole = store.save(duplicates.whole_sets(docs, lists.select("id").distinct()))
        none = spark.createDataFrame([], "a long, b long")
        counts.append(duplicates.remaining_pairs(sets, whole, lists, none, 85, store).distinct().count())
    assert counts[1] < 5 * counts[0] and counts[1] < 10 * 800


def test_low_estimates_are_verified(spark):
    # 40 of the 64 smallest values of both sets are common
    sketches = [(k, 500, [*range(40), *range(100 * k, 100 * k + 24)]) for k in (1, 2)]
    sets = spark.createDataFrame(sketches, "id long, n_shingles long, sketch array<long>")
    pairs = spark.createDataFrame([(2, 1)], "id long, other long")
    assert [tuple(r) for r in duplicates.plausible(sets, pairs, 85).collect()] == [(1, 2)]


def test_pipeline_drops_copies_that_share_four_fifths(spark, small_root):
    rng = random.Random(6)
    base = prose(rng, 182)
    docs = table(spark, [" ".join(base + prose(rng, 18)) for _ in range(2)] + ["a b c d e f g h", "a b c d e f g h i"])  # 178 of 214, 4 of 5
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_root).collect()} == {0, 2}
    assert duplicates.drop_near_duplicates(docs, 85).count() == 4


def test_repeated_windows_equal_a_comparison_of_all_windows(spark, texts):
    first: dict[tuple, int] = {}
    expected = {}
    for doc, text in enumerate(texts):
        words = plain_words(text, lower=False)
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), doc) < doc:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeats.strip_repeats(table(spark, texts)).collect()} == expected
    assert repeats.strip_repeats(table(spark, texts).limit(0)).count() == 0


def test_shards_take_rows_only_into_a_new_one_and_number_them(spark):
    docs = table(spark, [f"text {k}" for k in range(4000)] + [None])
    rows = shards.assign_shards(docs, 8).collect()
    slots = defaultdict(list)
    for r in rows:
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) < 1.25 * min(map(len, slots.values()))
    assert 300 < sum(r.grown_shard == 8 for r in rows) < 600
    assert shards.assign_shards(docs.limit(0), 8).count() == 0


@pytest.mark.parametrize("founded", [1, 3, 8])
def test_no_step_of_growth_moves_rows_between_old_shards(spark, founded):
    keys = spark.range(400).selectExpr("cast(id as string) as key")
    steps = [shards.shard_of(keys.key, shards.tree_of(n, founded)).cast("int").alias(f"n{n}") for n in range(founded, 21)]
    for row in keys.select(*steps).collect():
        assert all(new in (old, n) for n, (old, new) in enumerate(zip(row, row[1:], strict=False), founded))


def test_changed_weight_moves_rows_only_between_changed_subtrees(spark):
    docs = spark.range(5000).selectExpr("cast(id as string) as key")
    old = {"r1": {"k1": {"a": 1.0, "b": 1.0}, "k2": {"c": 1.0, "d": 1.0}}, "r2": {"k1": {"e": 1.0, "f": 1.0}}}
    new = {"r1": {"k1": {"a": 2.0, "b": 1.0}, "k2": {"c": 1.0, "d": 1.0}}, "r2": {"k1": {"e": 1.0, "f": 1.0}}}
    moves = Counter(map(tuple, docs.select(shards.shard_of(docs.key, old), shards.shard_of(docs.key, new)).collect()))
    moved = {x for x in moves if x[0] != x[1]}
    assert moved and not any(target in "ef" for _, target in moved)
    assert not moved & {("c", "d"), ("d", "c"), ("a", "b"), ("a", "c"), ("a", "d")}


def test_raked_weights_meet_all_targets(spark):
    rng = random.Random(2)
    cells = [(t, la, s, rng.randint(1, 900)) for t in "xy" for la in "pqr" for s in "abcd"]
    targets = {"topic": {"x": 0.5, "y": 0.5}, "lang": {"p": 0.2, "q": 0.3, "r": 0.5}, "source": dict.fromkeys("abcd", 0.25)}
    tables = {m: spark.createDataFrame(list(t.items()), f"{m} string, target double") for m, t in targets.items()}
    rows = mixing.rake(spark.createDataFrame(cells, "topic string, lang string, source string, tokens long"), tables).collect()
    for margin, target in targets.items():
        sums = Counter()
        for r in rows:
            sums[r[margin]] += r.weight
        assert sums == pytest.approx(target, abs=1e-3)


def test_raking_settles_where_targets_contradict_one_another(spark):
    # "is" occurs in source a only and should hold more than all of it
    cells = [("x", "is", "a", 500), ("x", "en", "a", 100), ("x", "en", "b", 900)]
    targets = {"topic": {"x": 1.0}, "lang": {"is": 0.6, "en": 0.4}, "source": {"a": 0.3, "b": 0.7}}
    tables = {m: spark.createDataFrame(list(t.items()), f"{m} string, target double") for m, t in targets.items()}
    rows = mixing.rake(spark.createDataFrame(cells, "topic string, lang string, source string, tokens long"), tables, rounds=40).collect()
    assert {(r.lang, r.source): r.weight for r in rows} == pytest.approx({("is", "a"): 0.3, ("en", "a"): 0, ("en", "b"): 0.7}, abs=1e-3)


def test_drawn_words_have_the_given_shares(spark):
    rng = random.Random(9)
    rows = [(k, "word " * rng.randint(1, 9), rng.choice(["en", "en", "de"]), rng.choice("aab"), rng.choice(["law", "art"])) for k in range(20_000)]
    targets = {"lang": {"en": 0.5, "de": 0.5}, "source": {"a": 0.4, "b": 0.6}, "topic": {"law": 0.7, "art": 0.3}}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    drawn = mixing.mix(docs, share=0.3, targets=targets).where("drawn").collect()
    total = sum(r.n_words for r in drawn)
    for column, shares in targets.items():
        sums = Counter()
        for r in drawn:
            sums[r[column]] += r.n_words / total
        assert sums == pytest.approx(shares, abs=0.03)
    wrong = {"lang": spark.createDataFrame([("en", 0.9), ("xx", 0.1)], "lang string, target double")}
    cells = spark.createDataFrame([("en", 1.0)], "lang string, weight double")
    assert [tuple(r) for r in mixing.unmet(cells, wrong).orderBy("value").collect()] == [("lang", "en", 0.9, 1.0), ("lang", "xx", 0.1, 0.0)]


def test_mix_draws_by_probability_and_handles_odd_rows(spark):
    docs = table(spark, [f"word {k}" for k in range(3000)] + ODD)
    rows = mixing.mix(docs).collect()
    assert len(rows) == 3000 + len(ODD) and all(0 < r.probability <= 1 for r in rows)
    assert sum(r.drawn for r in rows) == pytest.approx(sum(r.probability for r in rows), rel=0.05)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_one_tiny_source_does_not_lower_the_drawn_share(spark):
    docs = table(spark, [f"word {k} and some more words" for k in range(3000)])
    odd = table(spark, ["four words of Latin"], 3000).selectExpr("doc_id", "text", "'la' lang", "'own' source", "n_chars", "name", "key", "id")
    for some in (docs, docs.union(odd)):
        rows = mixing.mix(some, share=0.5).collect()
        assert sum(r.probability * r.n_words for r in rows) == pytest.approx(0.5 * sum(r.n_words for r in rows), rel=0.01)
    assert next(r.probability for r in rows if r.source == "own") == 1


def test_languages_of_held_out_documents(spark, data_dir):
    docs = languages.held_out(spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")))
    model = languages.train(docs.where("not held_out"))
    rows = languages.identify(docs.where("held_out and lang is not null"), model).select("lang", "language.*").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)
    odd = {r.doc_id: r.language.lang_pred for r in languages.identify(table(spark, [None, "", "12 !", "the and of"]), model).collect()}
    assert [odd[k] == "und" for k in range(4)] == [True, True, True, False]
    nothing = languages.train(docs.limit(0))
    assert {r.language.lang_pred for r in languages.identify(table(spark, ["text"]), nothing).collect()} == {"und"}


def test_pipeline_keeps_text_that_resembles_a_language(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    rng = random.Random(8)
    # made up for the test: random letters in no language
    noise = [(-k, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz   ") for _ in range(400)), None) for k in range(1, 21)]
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(spark.createDataFrame(noise, docs.schema)), "")
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    clean = {r.doc_id for r in languages.held_out(docs).where(r"held_out and lang is not null and text rlike '\\p{L}'").collect()}
    assert min(ids) >= 0 and len(clean & ids) > 0.99 * len(clean) > 100
    unlabelled = table(spark, ["some text", "12 !", None]).withColumn("lang", languages.F.lit(None).cast("string"))
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()] == [0]


def test_fingerprints_follow_shared_text(spark, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for doc, text in enumerate(texts):
        own, following = text or "", texts[doc - 1] or ""  # the first id comes last and is followed by the highest
        half = len(own) // 2
        changed = own[: len(own) - half] + following[:half]
        assert rows[doc].n_chars == len(own)
        assert rows[doc].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert rows[doc].fingerprint == fingerprints.fingerprint(own)
    long = [k for k in range(1, 40) if len(texts[k]) > 400]
    assert all(rows[k].near_edited > rows[k].near_next for k in long)
    assert fingerprints.fingerprint_edits(table(spark, texts).limit(0)).count() == 0


def test_rows_that_come_twice_and_rows_without_ids(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    docs = table(spark, [passage + " a", passage + " b", passage + " b"])
    found = repeats.strip_repeats(docs.union(docs)).collect()
    assert Counter((r.doc_id, r.n_removed) for r in found) == {(0, 0): 2, (1, 60): 2, (2, 61): 2}
    nameless = docs.withColumn("doc_id", languages.F.lit(None).cast("long"))
    assert fingerprints.fingerprint_edits(nameless).count() == 3


def test_stages_keep_columns_of_the_names_they_use(spark, small_root):
    used = ("overlap", "language", "topic", "drawn", "n_words", "probability")
    docs = spark.read.parquet(f"{small_root}/documents.parquet").selectExpr("*", *[f"'own' as {c}" for c in used])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_root)
        assert kept.columns == docs.columns and {r.topic + r.overlap + r.language for r in kept.collect()} == {"ownownown"}, name


def test_equal_passages_share_names_at_any_offset():
    rng = random.Random(4)
    passage = " ".join(prose(rng, 400))
    shifted = [fingerprints.fingerprint("x" * k + " " + passage) for k in range(5)]
    assert min(fingerprints.likeness(shifted[0], other) for other in shifted) > 0.85


def test_pipeline_keeps_clean_documents_and_numbers_them(spark, small_root):
    rows = corpus_pipeline.run(spark, small_root).collect()
    assert len(rows) == len({r.doc_id for r in rows}) > 50
    assert {"text", "shard", "slot"} <= set(rows[0].asDict())
    empty = spark.read.parquet(f"{small_root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_root).count() == 0

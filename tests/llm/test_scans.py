"""Licence and secret scans, token counts and benchmark overlap against plain searches of each text."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from reelstats.llm import decontaminate, licences, secrets, tokens
from tests.llm.helpers import ODD, letter_words, stored_texts, table

ASSIGN = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def shuffled(parts: list[str], joint: str, count: int = 1500) -> list[str]:
    rng = random.Random(5)
    return [joint.join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(count)]


def test_licence_phrases_are_found_wherever_their_words_stand():
    parts = "under the mit license apache version 2 cc by nc x".split()
    for text in [*ODD, *shuffled(parts, " "), *(t for _, t in stored_texts())]:
        words = letter_words(text)
        found = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in found]
        expected = (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))
        assert licences.scan_text(text)[:5] == expected


def test_licence_template_with_changed_words_is_covered():
    text = "Intro. " + licences.TEMPLATES[2][1].replace("binary forms", "compiled shapes") + " End."
    *_, base, labels, score, spans = licences.scan_text(text)
    assert (base, labels) == ("", "bsd") and 0.9 < score < 1 and spans.startswith("bsd:1:")
    assert licences.scan_text("Redistribution and use in source code is a topic")[5] == ""


def test_secrets_are_the_leftmost_matches_of_each_rule():
    # made-up fragments of credentials
    parts = ["token", "pass", "word", "api_", "key", "=", ":", " ", '"', "'", "AKIA", "ABCD1234", "abcdef0123456789", "0" * 20, "é", "secret", "xyz.", "\n", "toKen"]
    tables = secrets.compiled()
    for text in [*ODD, *shuffled(parts, ""), *(t for _, t in stored_texts())]:
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        joined = ",".join(f"{secrets.BASE[k]}:{a}:{b}" for a, k, b in sorted(spans))
        counts = tuple(sum(x[1] == k for x in spans) for k in range(3))
        assert secrets.scan_text(text, tables)[:4] == (*counts, hashlib.sha256(joined.encode()).hexdigest())


def test_other_secrets():
    made_up = "ghp_" + "a1B2" * 9
    assert secrets.scan_text(f"é {made_up} -----BEGIN RSA PRIVATE KEY-----", secrets.compiled())[4] == "github:2:42,private_key:43:74"


CREATIVE = "This work is licensed under a Creative Commons {} 4.0 International License."
GNU = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version 3 or later."


@pytest.mark.parametrize(
    "text, label",
    [
        (CREATIVE.format("Attribution"), "cc-by"),
        (CREATIVE.format("Attribution-ShareAlike"), "cc-by-sa"),
        (CREATIVE.format("Attribution-NonCommercial"), "cc-by-nc"),
        (CREATIVE.format("Attribution-Non Commercial-Share Alike"), "cc-by-nc-sa"),
        (CREATIVE.format("Attribution-NoDerivatives"), "cc-by-nd"),
        (CREATIVE.format("Attribution-NonCommercial-NoDerivs"), "cc-by-nc-nd"),
        (GNU.format("General Public License"), "gpl"),
        (GNU.format("Lesser General Public License"), "lgpl"),
        (GNU.format("Affero General Public License"), "agpl"),
        ("Licensed under the GNU Lesser General Public License, version 2.1", "lgpl"),
        ("Licensed under the GNU General Public License, version 2", "gpl"),
    ],
)
def test_licences_with_nearly_the_same_wording_are_told_apart(text, label):
    assert licences.scan_text("Notice. " + text + " And so on.")[5] == label


@pytest.mark.parametrize("scan, column", [(licences.scan, "licence"), (secrets.scan, "secrets")])
def test_scans_keep_rows_and_columns(spark, scan, column):
    docs = table(spark, ODD)
    assert scan(docs).columns == [*docs.columns, column]
    assert scan(docs).count() == len(ODD)
    assert scan(docs.limit(0)).count() == 0


def test_token_counts_equal_the_library_and_are_cached(spark, tmp_path):
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library = Tokenizer.from_file(path)
        texts = [*ODD[:-4], *ODD[-3:], "It's <|endoftext|>x <|ENDOFTEXT|>", "é a b c", *(t for _, t in stored_texts()[:300])]
        docs, cache = table(spark, texts), str(tmp_path / name)
        counts = {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, path, cache).collect()}
        assert counts == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
        before = spark.read.parquet(cache).count()
        tokens.count_tokens(table(spark, [*texts, "brand new words"]), path, cache).collect()
        assert spark.read.parquet(cache).count() == before + 1


def overlap(text: str | None, items: list[tuple[int, str | None]]) -> tuple:
    words, hit, met = letter_words(text), set(), set()
    for item, passage in items:
        own = letter_words(passage)
        size = min(13, len(own))
        wanted = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in wanted:
                hit.update(range(k, k + size))
                met.add(str(item))
    digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
    return len(words), len(hit), len(met), digest, len(hit) > 0 and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("filter_bits", [decontaminate.FILTER_BITS, 64])
def test_benchmark_passages_are_found_in_full(spark, monkeypatch, filter_bits):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(12)]
    items = [(k, " ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 12, 13, 14, 40])))) for k in range(25)]
    items = [x for x in items if len(x[1]) > 3] + [(90, None), (91, " .,"), (92, items[3][1])]
    texts = list(ODD)
    for _ in range(60):
        passage = rng.choice(items)[1] or ""
        cut = passage.split()[rng.randint(0, 3) :]
        texts.append(" ".join([*(f"f{rng.randint(0, 99)}" for _ in range(rng.randint(0, 300))), *cut, "End."]))
    monkeypatch.setattr(decontaminate, "FILTER_BITS", filter_bits)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = table(spark, texts)
    found = {r.doc_id: tuple(r.overlap) for r in decontaminate.check(docs, benchmark).collect()}
    assert found == {k: overlap(t, items) for k, t in enumerate(texts)}
    kept = decontaminate.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not x[4] for x in found.values())
    assert decontaminate.check(docs, benchmark.limit(0)).where("overlap.n_hit > 0").count() == 0

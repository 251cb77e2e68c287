"""Licence scan: matching statistics of each text against a suffix automaton of licence wording.

The automaton holds every run of words of every template. Reading a text word by word, it knows
at each word the longest run ending there that occurs in some template. Long runs that follow one
another in a template, with small gaps, are chained into one covered span of that template.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.columns import documents, per_text

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Licence wording, of which a large part must occur.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
]
#: Names of licences that share one wording, which holds the name in full.
VARIANTS = [
    (
        "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation",
        {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License", "agpl": "GNU Affero General Public License"},
    ),
    (
        "licensed under the {}, version",
        {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License", "agpl": "GNU Affero General Public License"},
    ),
    (
        "This work is licensed under a Creative Commons {}",
        {
            "cc-by": "Attribution",
            "cc-by-sa": "Attribution-ShareAlike",
            "cc-by-nc": "Attribution-NonCommercial",
            "cc-by-nd": "Attribution-NoDerivatives",
            "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
            "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
        },
    ),
]
TEMPLATES += [(label, wording.format(name)) for wording, names in VARIANTS for label, name in names.items()]
#: Words that tell such licences apart. A span needs those of its template and no others, also not in the
#: few words after it.
TELLING = re.compile(rb"(lesser|affero)|share ?(alike)|non ?(commercial)|no ?(deriv)")
AFTER = 6
#: Shortest run of words that counts towards a template, most words between two chained runs,
#: and the share of a template that must be covered.
MIN_RUN, MAX_GAP, MIN_COVER = 4, 8, 0.7

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: digits, letters and everything outside ASCII."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class SuffixAutomaton:
    """All runs of words of several word lists.

    ``places[state]`` holds (list, end position) of every occurrence of the state's runs, and
    ``whole[state]`` (length, list) of each entire list that is a suffix of the state's runs.
    """

    def __init__(self, lists: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[set[tuple[int, int]]] = [set()]
        ends = []
        for number, words in enumerate(lists):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.places[last].add((number, at + 1))
            ends.append((last, len(words), number))
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.next]
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            self.places[self.link[state]] |= self.places[state]
        for state, size, number in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.whole[state].append((size, number))
        for state in by_length:
            self.whole[state] = self.whole[state] + self.whole[self.link[state]]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.places.append(set())
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of parent's longest run plus word, made out of a longer one if needed."""
        state = self.next[parent][word]
        if self.length[state] == self.length[parent] + 1:
            return state
        short = self._state(self.length[parent] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = short
        while parent >= 0 and self.next[parent].get(word) == state:
            self.next[parent][word] = short
            parent = self.link[parent]
        return short

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new


def telling(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Which words that tell licences apart stand among ``words``."""
    return set(TELLING.findall(b" ".join(words)))


@cache
def _licences() -> tuple[SuffixAutomaton, list[str], list[int], list[set]]:
    lists = [words_of(x) for x in PHRASES] + [words_of(text) for _, text in TEMPLATES]
    labels = [*PHRASES.values(), *(label for label, _ in TEMPLATES)]
    return SuffixAutomaton(lists), labels, [len(x) for x in lists], [telling(x) for x in lists]


def scan_text(text: str | None) -> tuple:
    """Licences of one text; see ``scan`` for the fields."""
    automaton, labels, sizes, marks = _licences()
    following, link, length, whole = automaton.next, automaton.link, automaton.length, automaton.whole
    words = words_of(text)
    named: list[tuple[int, int]] = []
    long: list[tuple[int, int, int]] = []
    state = run = 0
    for at, word in enumerate(words):
        if word in following[state]:
            run += 1
        else:
            if run >= MIN_RUN:
                long.append((at - run, at, state))
            while state and word not in following[state]:
                state = link[state]
            run = length[state] + 1 if word in following[state] else 0
        state = following[state].get(word, 0)
        for size, number in whole[state]:
            if size <= run and number < len(PHRASES):
                named.append((at + 1 - size, number))
    if run >= MIN_RUN:
        long.append((len(words) - run, len(words), state))

    chains = [x for x in _chains(long, automaton, sizes) if telling(words[x[2] : x[3] + AFTER]) == marks[x[1]]]
    spans = [(number, start, end) for share, number, start, end in chains if share >= MIN_COVER]
    score = min(1.0, max((x[0] for x in chains), default=0.0))
    base = sorted({labels[number] for _, number in named})
    starts = [start for start, _ in named]
    found = sorted({*base, *(labels[number] for number, _, _ in spans)})
    return (
        len(words), len(named), min(starts, default=None), max(starts, default=None), ",".join(base), ",".join(found),
        1.0 if named else score, ",".join(f"{labels[n]}:{a}:{b}" for n, a, b in sorted(spans, key=lambda x: x[1:])),
    )


def _chains(long: list[tuple[int, int, int]], automaton: SuffixAutomaton, sizes: list[int]) -> list[tuple[float, int, int, int]]:
    """Chains of long runs that go forward in one template: covered share, template, start and end in the text."""
    open_chains: dict[int, list[int]] = {}  # by template: start and end in the text, end in the template, words covered
    done: list[tuple[int, list[int]]] = []
    for start, end, state in long:
        for number, place in sorted(automaton.places[state]):
            if number < len(PHRASES):
                continue
            chain, first = open_chains.get(number), place - (end - start)
            if chain and chain[1] == end and chain[2] >= place:
                continue  # a second place of the same run
            if chain and start - chain[1] <= MAX_GAP and place > chain[2]:
                chain[3] += place - max(first, chain[2])
                chain[1:3] = end, place
                continue
            if chain:
                done.append((number, chain))
            open_chains[number] = [start, end, place, end - start]
    done += open_chains.items()
    return [(chain[3] / sizes[number], number, chain[0], chain[1]) for number, chain in done]


FIELDS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans string"
)


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``licence``.

    Fields: ``n_words``; ``n_base``, the places where a licence phrase stands, with the first and
    last word they start at; ``base_labels`` of those phrases; ``labels`` that also count covered
    templates; ``score``, 1 for a phrase or else the largest covered share of a template; ``spans``
    as label:start:end in words. A null or empty text has no words, no labels and score 0.
    """
    return docs.withColumn("licence", per_text(FIELDS, lambda: scan_text)(F.col("text")))


def licence_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan(documents(spark, root).select("doc_id", "text")).select("doc_id", "licence.*")

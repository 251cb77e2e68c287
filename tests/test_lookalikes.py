"""Movies with nearly the same title, against a comparison of all pairs."""

from __future__ import annotations

import random

from reelstats.plans.lookalikes import possible_duplicate_movies


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_titles_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [(1, "Up", "2009-01-01"), (2, "U.P.!", "2009-12-31T00:00"), (3, "up", "2010-01-01"), (4, "?!", "2009-01-01"), (5, "Up", None), (1, "Up", "2009-01-01")]
    rows += [(6, "The Long Road 2", "2001-01-01"), (7, "The Long Road 3", "2001-01-01"), (8, "The Löng Road 2", "2001-01-01"), (9, None, "2001-01-01")]
    for k in range(40):
        base = "".join(rng.choice("abcé ") for _ in range(rng.choice([9, 10, 19, 20, 31, 58])))
        for copy in range(5):  # made-up misspellings
            letters = list(base)
            for _ in range(rng.randint(0, 5)):
                at = rng.randrange(len(letters))
                letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
            rows.append((100 + 5 * k + copy - copy // 4, "".join(letters), f"200{k % 3}-05-05"))
    keys = [(i, "".join(c for c in t.lower() if c.isalnum()), d[:4]) for i, t, d in rows if t and d]
    expected: dict[tuple[int, int], int] = {}
    for a, x, year in keys:
        for b, y, other in keys:
            if a < b and year == other and x and y and [c for c in x if c.isdigit()] == [c for c in y if c.isdigit()]:
                n = distance(x, y)
                if 10 * n <= max(len(x), len(y)):
                    expected[a, b] = min(n, expected.get((a, b), n))
    movies = spark.createDataFrame(rows, "movie_id long, title string, released string")
    found = possible_duplicate_movies(movies)
    assert {(r.movie_a, r.movie_b): r.distance for r in found.collect()} == expected and len(expected) > 60
    assert found.count() == len(expected) and possible_duplicate_movies(movies.limit(0)).count() == 0

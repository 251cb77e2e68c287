"""Secret scan: all rules in one deterministic automaton that reads each text's bytes once.

Rules are regular expressions over bytes. They are turned into a nondeterministic automaton,
made deterministic by subset construction and minimised into one table of transitions. A state
of the combined automaton knows, for each rule, the attempts at a match that are still alive,
oldest first, so matches are the leftmost and longest ones and do not overlap within a rule.
Where a match ends, the reversed rule is read backwards to find where it began.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.columns import documents, per_text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the fewest bytes of a match (of its value, for assignments)."""

    kind: str
    pattern: str
    least: int


#: The order is that of spans with the same start.
RULES = (
    Rule("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 8),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
)


class _Parser:
    """Patterns of literals, escapes, classes, groups, ``|``, ``?``, ``*``, ``+``, ``{n}`` and ``{n,}`` as nested tuples."""

    def __init__(self, pattern: str):
        self.rest = deque(pattern)

    def choice(self) -> tuple:
        options = [self.sequence()]
        while self.rest and self.rest[0] == "|":
            self.rest.popleft()
            options.append(self.sequence())
        return ("or", *options)

    def sequence(self) -> tuple:
        items = []
        while self.rest and self.rest[0] not in "|)":
            item = self.atom()
            while self.rest and self.rest[0] in "?*+{":
                items_of = {"?": lambda x: [("or", x, ("and",))], "*": lambda x: [("many", x)], "+": lambda x: [x, ("many", x)]}
                if (mark := self.rest.popleft()) == "{":
                    count = "".join(iter(self.rest.popleft, "}"))
                    item = ("and", *[item] * int(count.rstrip(",")), *[("many", item)] * count.endswith(","))
                else:
                    item = ("and", *items_of[mark](item))
            items.append(item)
        return ("and", *items)

    def atom(self) -> tuple:
        char = self.rest.popleft()
        if char == "(":
            inner = self.choice()
            self.rest.popleft()
            return inner
        if char != "[":
            return ("byte", frozenset([self.code(char)]))
        members: set[int] = set()
        while (char := self.rest.popleft()) != "]":
            low = high = self.code(char)
            if self.rest[0] == "-" and self.rest[1] != "]":
                self.rest.popleft()
                high = self.code(self.rest.popleft())
            members.update(range(low, high + 1))
        return ("byte", frozenset(members))

    def code(self, char: str) -> int:
        if char != "\\":
            return ord(char)
        char = self.rest.popleft()
        return int(self.rest.popleft() + self.rest.popleft(), 16) if char == "x" else ord(char)


def _backwards(node: tuple) -> tuple:
    kind, *parts = node
    if kind == "byte":
        return node
    return (kind, *(_backwards(x) for x in (reversed(parts) if kind == "and" else parts)))


class _Positions:
    """The places of a pattern where a byte is read, and which may come after which; place -1 is the end."""

    def __init__(self, node: tuple):
        self.bytes: list[frozenset[int]] = []
        self.after: list[set[int]] = []
        first, last, empty = self._add(node)
        for place in last:
            self.after[place].add(-1)
        self.first = frozenset(first | {-1} if empty else first)

    def _add(self, node: tuple) -> tuple[set[int], set[int], bool]:
        """First and last places of ``node``, and whether it matches nothing at all."""
        kind, *parts = node
        if kind == "byte":
            self.bytes.append(parts[0])
            self.after.append(set())
            return {len(self.bytes) - 1}, {len(self.bytes) - 1}, False
        first: set[int] = set()
        last: set[int] = set()
        empty = kind == "and"
        for own_first, own_last, own_empty in map(self._add, parts):
            if kind == "and":
                self._join(last, own_first)
                first = first | own_first if empty else first
                last = last | own_last if own_empty else own_last
                empty = empty and own_empty
            else:
                first, last, empty = first | own_first, last | own_last, empty or own_empty
        if kind == "many":
            self._join(last, first)
        return first, last, empty or kind == "many"

    def _join(self, last: set[int], first: set[int]) -> None:
        for place in last:
            self.after[place] |= first

    def step(self, places: frozenset[int], byte: int) -> frozenset[int]:
        return frozenset().union(*(self.after[p] for p in places if p >= 0 and byte in self.bytes[p]))


def _advance(rule: _Positions, attempts: tuple, byte: int, search: bool) -> tuple:
    """The attempts at a match that are alive after one more byte, oldest first.

    Once the oldest has matched, younger ones are dropped: it may only grow from there.
    """
    alive: list[frozenset[int]] = []
    seen: set[int] = set()
    for places in [*attempts, *[rule.first] * search]:
        new = rule.step(places, byte) - seen
        if new:
            if search and (-1 in new and alive or -1 in places and -1 not in new):
                raise ValueError("matches of a rule must be decided at their first possible end")
            alive.append(new)
            seen |= new
            if -1 in new:
                break
    return tuple(alive)


def automaton(patterns: list[tuple], search: bool) -> tuple[list[list[int]], list[int]]:
    """Minimal transitions (by state, then byte) and, by state, a bit for each pattern that matches there.

    State 0 is the start. With ``search``, a match may begin at any byte.
    """
    rules = [_Positions(x) for x in patterns]
    alike: dict[tuple, list[int]] = {}  # bytes that no pattern tells apart
    for byte in range(256):
        alike.setdefault(tuple(byte in x for rule in rules for x in rule.bytes), []).append(byte)
    start = tuple(() if search else (rule.first,) for rule in rules)
    number, moves, queue = {start: 0}, [], deque([start])
    while queue:
        state = queue.popleft()
        row = []
        for members in alike.values():
            after = tuple(_advance(rule, own, members[0], search) for rule, own in zip(rules, state, strict=True))
            if after not in number:
                number[after] = len(number)
                queue.append(after)
            row.append(number[after])
        moves.append(row)
    matches = [sum(1 << k for k, own in enumerate(state) if own and -1 in own[0]) for state in number]

    part = matches  # states of one part are the same state unless a byte leads them to different parts
    while True:
        names: dict[tuple, int] = {}
        finer = [names.setdefault((part[s], *(part[t] for t in row)), len(names)) for s, row in enumerate(moves)]
        if len(names) == len(set(part)):
            break
        part = finer
    first_of = {name: state for state, name in reversed(list(enumerate(finer)))}
    table = [[0] * 256 for _ in names]
    for name, state in first_of.items():
        for members, target in zip(alike.values(), moves[state], strict=True):
            for byte in members:
                table[name][byte] = finer[target]
    return table, [matches[first_of[name]] for name in range(len(names))]


@cache
def compiled() -> tuple:
    """The tables of all rules together, and of each rule read backwards; a few seconds of work."""
    trees = [_Parser(rule.pattern).choice() for rule in RULES]
    return automaton(trees, search=True), [automaton([_backwards(x)], search=False) for x in trees]


def _start(data: bytes, end: int, floor: int, reversed_rule: tuple) -> int:
    """Where the longest match that ends at ``end`` begins, not before ``floor``."""
    table, matches = reversed_rule
    state, start = 0, end
    for at in range(end - 1, floor - 1, -1):
        state = table[state][data[at]]
        if matches[state]:
            start = at
        elif all(target == state for target in table[state]):
            break
    return start


def _long_enough(rule: Rule, match: bytes) -> bool:
    if rule.kind == "assign":
        match = re.split(rb"""[:=] *["']?""", match, maxsplit=1)[1]
    return len(match) >= rule.least


def find(data: bytes, tables: tuple) -> list[tuple[int, int, int]]:
    """Start, rule number and end of every secret, in bytes, by start and rule."""
    (table, matches), backwards = tables
    ends: list[dict[int, int]] = [{} for _ in RULES]  # by rule: the byte after each match, keyed by its first end
    growing = [(-1, -1)] * len(RULES)
    state = 0
    for at, byte in enumerate(data, 1):
        state = table[state][byte]
        if found := matches[state]:
            for k in range(len(RULES)):
                if found >> k & 1:
                    first = growing[k][0] if growing[k][1] == at - 1 else at
                    growing[k] = first, at
                    ends[k][first] = at
    out = []
    for k, rule in enumerate(RULES):
        floor = 0
        for end in ends[k].values():
            start = _start(data, end, floor, backwards[k])
            floor = end
            if _long_enough(rule, data[start:end]):
                out.append((start, k, end))
    return sorted(out)


def scan_text(text: str | None, tables: tuple) -> tuple:
    """Secrets of one text; see ``scan`` for the fields."""
    data = (text or "").encode("utf-8", "replace")
    spans, chars, at = [], 0, 0
    for start, k, end in find(data, tables):
        chars, at = chars + len(data[at:start].decode("utf-8", "replace")), start
        spans.append((RULES[k].kind, chars, chars + end - start))  # secrets are ASCII: as many characters as bytes
    joined = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
    base = [x for x in spans if x[0] in BASE]
    digest = hashlib.sha256(",".join(f"{kind}:{a}:{b}" for kind, a, b in base).encode()).hexdigest()
    return (*(sum(x[0] == kind for x in base) for kind in BASE), digest, joined)


#: Kinds that are counted and digested one by one; spans hold all kinds.
BASE = ("assign", "access", "hex")
FIELDS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``secrets``.

    Fields: ``n_assign``, ``n_access`` and ``n_hex``, the assignments, access keys and long
    hexadecimal strings found; ``base_sha256``, the digest of those spans; ``spans``, all secrets
    as kind:start:end in characters, by start. A null or empty text has none.
    """
    tables = compiled()  # here, once, rather than in every task
    return docs.withColumn("secrets", per_text(FIELDS, lambda: partial(scan_text, tables=tables))(F.col("text")))


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return scan(documents(spark, root).select("doc_id", "text")).select("doc_id", "secrets.*")

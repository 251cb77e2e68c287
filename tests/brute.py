"""Plain-Python versions of line parsers and graph algorithms, used as test oracles."""

from __future__ import annotations

import re
from datetime import datetime, timezone

_INT = re.compile(r"-?[0-9]+\Z")
_SIGNED = re.compile(r"[+-]?[0-9]+\Z")
_DEC = re.compile(r"[+-]?[0-9]+(?:\.[0-9]+)?\Z")


def split_quoted(line: str):
    """CSV fields of a line with double-quote quoting, or ``None`` when the quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(line[j:k])
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def _long(s, pattern=_INT):
    if s is None or not pattern.match(s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def rating_line(line: str):
    if line.endswith("\r"):
        line = line[:-1]
    f = split_quoted(line)
    if f is None or len(f) < 3:
        return None
    f = [x.strip(" \t") for x in f]
    u, m = _long(f[0]), _long(f[1])
    r = float(f[2]) if _DEC.match(f[2]) else None
    if u is None or m is None or r is None:
        return None
    t = None
    if len(f) >= 4 and f[3] != "":
        s = _long(f[3])
        if s is None:
            return None
        t = datetime.fromtimestamp(s, timezone.utc).replace(tzinfo=None)
    return (u, m, r, t)


def movie_line(line: str):
    f = split_quoted(line)
    if f is None or len(f) < 8:
        return None
    f = [None if x == "" else x for x in f[:8]]
    mid = _long(f[0])
    if mid is None:
        return None
    money = []
    for x in (f[5], f[6]):
        v = _long(x) if x is not None else None
        if x is not None and v is None:
            return None
        money.append(v)
    pop = None
    if f[7] is not None:
        if not _DEC.match(f[7]):
            return None
        pop = float(f[7])
    return (mid, f[1], f[2], f[3], f[4], money[0], money[1], pop)


def split_line(line: str):
    pieces = line.split(",")

    def read(i, pattern):
        if i >= len(pieces):
            return None
        p = pieces[i].strip(" \t\n\r\f\x0b")
        return p if pattern.match(p) else None

    u, m, r = read(0, _SIGNED), read(1, _SIGNED), read(2, _DEC)
    return (_long(u, _SIGNED) if u else None, _long(m, _SIGNED) if m else None, float(r) if r else None, len(pieces))


def components(edges):
    """Per user, (smallest movie id in its component, number of movies in it), by union-find."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        a, b = find(("u", u)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for u, m in edges:
        groups.setdefault(find(("m", m)), set()).add(m)
    out = {}
    for u, m in edges:
        ms = groups[find(("u", u))]
        out[u] = (min(ms), len(ms))
    return out

"""Plain Python versions of the text operators, row by row and pair by pair."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGNED = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def strong_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans of assignments, access ids and hexadecimal runs, in report order."""
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def without_shared_lines(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    """doc_id to the number of lines, of dropped lines, and the text that is left."""
    split = {d: [(line, lower(line.strip(SPACE))) for line in (text or "").split("\n")] for d, text in docs.items()}
    holders = defaultdict(set)
    for d, lines in split.items():
        for _, key in lines:
            if len(key) >= 40:
                holders[key].add(d)
    result = {}
    for d, lines in split.items():
        kept = [line for line, key in lines if len(holders.get(key, ())) < 5 or max(holders[key]) == d]
        result[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = WORD.findall(lower(text or ""))
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def near_classes(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """doc_id to its number of shingles and the smallest doc_id reachable over links."""
    sets = {d: shingles(text) for d, text in docs.items()}
    root = {d: d for d in docs}

    def top(d: int) -> int:
        while root[d] != d:
            d = root[d]
        return d

    postings = defaultdict(list)
    for d in sorted(sets):
        common = Counter(other for s in sets[d] for other in postings[s])
        for other, both in common.items():
            if 100 * both >= 75 * (len(sets[d]) + len(sets[other]) - both):
                a, b = sorted((top(d), top(other)))
                root[b] = a
        for s in sets[d]:
            postings[s].append(d)
    return {d: (len(sets[d]), top(d)) for d in docs}


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated 3-word windows."""
    text = text or ""
    found = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    inside = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(inside)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

"""The same results computed plainly, on one machine, text by text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def valid(kind: int, found: str) -> bool:
        digits = [int(c) for c in found if c in "0123456789"]
        if kind == 1:
            return all(int(p) <= 255 for p in found.split("."))
        if kind == 2:
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    return sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m.group()))


def quality_counts(text: str) -> tuple[int, int, int, int, int]:
    words, lines = WORD.findall(text), text.split("\n")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    again = sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i])
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(repeated)


def near_groups(docs: list[tuple[int | None, str | None]]) -> list[tuple[int, int | None]]:
    """(number of shingles, smallest id of the group) of each document."""
    sets = []
    for _, text in docs:
        words = WORD.findall(lowered(text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    holders = defaultdict(list)
    for i, shingles in enumerate(sets):
        for s in shingles:
            holders[s].append(i)
    root = list(range(len(docs)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, shingles in enumerate(sets):
        for j, common in Counter(j for s in shingles for j in holders[s] if j < i).items():
            if 100 * common >= 75 * (len(shingles) + len(sets[j]) - common):
                root[find(i)] = find(j)
    ids = defaultdict(list)
    for i, (doc_id, _) in enumerate(docs):
        ids[find(i)] += [doc_id] if doc_id is not None else []
    return [(len(s), min(ids[find(i)], default=None)) for i, s in enumerate(sets)]


def without_shared(docs: list[tuple[int, str | None]]) -> list[tuple[int, int, str]]:
    """(lines, lines dropped, text left) of each document."""
    def key(line: str) -> str:
        return lowered(line.strip(" \t\n\r\x0b\x0c"))

    holders = defaultdict(list)
    for doc_id, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    result = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        result.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def level_targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Shares of 1.5 times all sizes, capped at twice each size, by handing
    out the excess again until none is left."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), 1.5 * sum(sizes)
    while open_ and left > 1e-9:
        total = sum(weights[i] for i in open_)
        offers = {i: left * weights[i] / total for i in open_}
        left = 0.0
        for i, offer in offers.items():
            taken = min(offer, 2 * sizes[i] - targets[i])
            targets[i] += taken
            left += offer - taken
            if targets[i] >= 2 * sizes[i] - 1e-9:
                open_.discard(i)
    return targets

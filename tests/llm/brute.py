"""Plain-Python versions of what the operations compute, for small tables."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

LOWER = {i: i + 32 for i in range(65, 91)}


def words(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]


def shingles(text: str | None, length: int = 5) -> frozenset:
    found = words(text)
    if len(found) < length:
        return frozenset([tuple(found)]) if found else frozenset()
    return frozenset(tuple(found[i : i + length]) for i in range(len(found) - length + 1))


def near_copy_groups(texts: dict[int, str | None], percent: int = 75, length: int = 5) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of each document, from all pairs."""
    sets = {i: shingles(t, length) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def bm25(texts: dict[int, str | None], query: int, count: int) -> list[int]:
    """Ids of the best matches for a document's whole text."""
    bags = {i: Counter(words(t)) for i, t in texts.items()}
    used = Counter(w for bag in bags.values() for w in bag)
    mean = sum(map(Counter.total, bags.values())) / len(bags)
    scores = {}
    for i, bag in bags.items():
        norm = 1.2 * (0.25 + 0.75 * bag.total() / mean)
        parts = [n * math.log1p((len(bags) - used[w] + 0.5) / (used[w] + 0.5)) * bag[w] * 2.2 / (bag[w] + norm) for w, n in bags[query].items() if w in bag]
        if parts and i != query:
            scores[i] = round(sum(parts), 6)
    return sorted(scores, key=lambda i: (-scores[i], i))[:count]


def periodic_runs(words: list, least_words: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all periods at all positions."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def prefix_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes: smallest member, depth, parent, members, children, leaves, repeated text, digest of ended members."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ended = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        nodes.add((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
            sum(len(other) == len(node) + 1 for other in below),
            sum(not any(o[:-1] == other for o in members if o) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            sha256(ended.encode()).hexdigest(),
        ))
    return nodes

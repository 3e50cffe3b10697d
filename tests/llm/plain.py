"""Brute-force reference implementations of the operators in pure Python."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def sha256(content: bytes | str) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> frozenset:
    """Return the distinct sliding windows; a non-empty sequence shorter than ``width`` yields itself."""
    starts = range(max(len(items) - width + 1, 1)) if items else []
    return frozenset(tuple(items[start : start + width]) for start in starts)


def word_shingles(text: str | None, width: int) -> frozenset:
    """Return the word shingles of a text, lowercasing only ASCII letters."""
    return windows([word.encode().lower() for word in words(text)], width)


def sorted_distinct_documents(rows) -> list[tuple]:
    """Return the distinct documents sorted by ID (nulls last), then by text."""
    return sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )


def links(sets: list[frozenset], threshold: float) -> dict[tuple[int, int], Fraction]:
    """Return the Jaccard similarity of each pair of sets meeting the threshold, keyed by index pair."""
    inverted_index = defaultdict(list)
    for index, elements in enumerate(sets):
        for element in elements:
            inverted_index[element].append(index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    similarities = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: value
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def links_by_rare_elements(
    sets: list[frozenset], threshold: float
) -> list[tuple[int, int]]:
    """Return the same pairs as ``links``, using prefix filtering to scale to more sets.

    Two similar sets must share an element that is among the rarest of each.
    """
    frequencies = Counter(item for elements in sets for item in elements)
    inverted_index = defaultdict(set)
    pairs, threshold = [], Fraction(str(threshold))
    for b, current in enumerate(sets):
        by_frequency = sorted(
            current, key=lambda element: (frequencies[element], element)
        )
        prefix_postings = [
            inverted_index[element]
            for element in by_frequency[: int(len(current) * (1 - threshold)) + 1]
        ]
        candidates = set().union(*prefix_postings)
        pairs += [
            (a, b)
            for a in candidates
            if len(sets[a] & current) >= threshold * len(sets[a] | current)
        ]
        for postings in prefix_postings:
            postings.add(b)
    return pairs


def component_roots(num_nodes: int, edges) -> list[int]:
    """Return the lowest node index in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return list(map(find, range(num_nodes)))


def deduplicate_similar_lines(
    rows, shingle_fn, threshold: float, find_pairs=links
) -> list[tuple]:
    """Return each row's ID and text, keeping only the first line of each near-duplicate cluster."""
    lines = [
        (row, line)
        for row in sorted_distinct_documents(rows)
        for line in (row[1] or "").split("\n")
    ]
    sets = [shingle_fn(line) for _, line in lines]
    retained_lines = defaultdict(list)
    for index, root in enumerate(
        component_roots(len(lines), find_pairs(sets, threshold))
    ):
        if root == index:
            retained_lines[lines[index][0]].append(lines[index][1])
    return [
        (row[0], None if row[1] is None else "\n".join(retained_lines[row]))
        for row in rows
    ]

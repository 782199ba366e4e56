"""Brute-force reference implementations of the operators."""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

from tests.llm.made_up import Row


def shingles(words: list, width: int = 5) -> frozenset:
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def matches(a: frozenset, b: frozenset, threshold_pct: int = 75) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted([find_root(a), find_root(b)])
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    return shingles((text or "").encode().lower().split(), width)


def near_duplicate_classes(
    rows: list[Row], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingle_sets = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    pairs = combinations([row for row in shingle_sets if row[0] is not None], 2)
    components = find_connected_components(
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if matches(set_a, set_b, threshold_pct)
    )
    return [
        (doc_id, len(tokens), components.get(doc_id, doc_id))
        for doc_id, tokens in shingle_sets
    ]


def remove_duplicate_lines(
    rows: list[Row], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    lines = [
        ((doc_id, line_no), shingles(re.findall(r"[^ \t\r]+", line.lower()), width))
        for doc_id, text in rows
        if doc_id is not None and text
        for line_no, line in enumerate(text.split("\n"))
    ]
    inverted_index = defaultdict(set)
    for line in lines:
        for token in line[1]:
            inverted_index[token].add(line)
    removed = defaultdict(set)
    for line_key, tokens in lines:
        candidates = set().union(*(inverted_index[token] for token in tokens))
        if any(
            other_key < line_key and matches(tokens, other_tokens, threshold_pct)
            for other_key, other_tokens in candidates
        ):
            removed[line_key[0]].add(line_key[1])

    def rebuild_text(doc_id: int | None, text: str) -> str:
        return "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed[doc_id]
        )

    return [
        (doc_id, text and rebuild_text(doc_id, text), sorted(removed[doc_id]))
        for doc_id, text in rows
    ]


def runs(mask: bytearray) -> list[dict]:
    return [
        {"start": run.start(), "end": run.end()} for run in re.finditer(b"\1+", mask)
    ]


def remove_duplicate_passages(rows: list[Row], window: int = 50) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + window]] < doc_id
            ):
                mask[start : start + window] = b"\1" * window
        results.append(
            (
                doc_id,
                runs(mask),
                bytes(
                    byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
                ),
            )
        )
    return results


def tokenise_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def compute_contamination(
    rows: list[Row], benchmark_items: list[Row], width: int = 10
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for window in shingles(tokenise_words(text), width):
            item_ids_by_ngram[window].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenise_words(text)
        mask, item_ids = bytearray(len(words)), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    mask[start : start + length] = b"\1" * length
                    item_ids |= matched_ids
        results.append(
            (doc_id, len(words), runs(mask), sorted(map(str, item_ids - {None})))
        )
    return results

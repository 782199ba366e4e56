import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.induced_sort import ScratchAllocator, sort_suffixes


def naive_suffix_sort(text: list[int], max_lcp: int) -> tuple[list[int], list[int]]:
    suffixes = sorted(
        (text[start : text.index(0, start)], start)
        for start in range(len(text))
        if text[start]
    )
    strings = [suffix for suffix, _ in suffixes]
    lcp = [
        max(
            length
            for length in range(min(max_lcp, len(a), len(b)) + 1)
            if a[:length] == b[:length]
        )
        for a, b in zip([[], *strings], strings)
    ]
    return [start for _, start in suffixes], lcp


@settings(max_examples=150, deadline=None, database=None)
@given(
    strings=st.lists(
        st.tuples(st.lists(st.integers(1, 3), max_size=14), st.integers(1, 5)),
        min_size=1,
        max_size=6,
    ),
    limit=st.integers(1, 20),
    batch=st.sampled_from([1, 3, 16, 1024]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(strings, limit, batch):
    text = [0] + [
        symbol for string, repeats in strings for symbol in string * repeats + [0]
    ]
    suffix_array, lcp = sort_suffixes(
        np.array(text), 4, limit, ScratchAllocator(batch=batch)
    )
    assert (suffix_array.tolist(), lcp.tolist()) == naive_suffix_sort(text, limit)


def test_handles_worst_case_recursion_on_fibonacci_word():
    prev_word, word = [1], [1, 2]
    while len(word) < 600:
        prev_word, word = word, word + prev_word
    text = [0, *word, 0, *word, 0]
    suffix_array, lcp = sort_suffixes(
        np.array(text), 3, 130, ScratchAllocator(batch=100)
    )
    assert (suffix_array.tolist(), lcp.tolist()) == naive_suffix_sort(text, 130)


def test_spills_to_disk_when_shard_exceeds_memory_budget(tmp_path):
    chunk = np.random.default_rng(0).integers(0, 40, 100_000)
    text = np.concatenate([[0], *[chunk] * 10, [0]]).astype(np.int16)
    expected = sort_suffixes(text, 40, 8, ScratchAllocator())
    tracemalloc.start()
    actual = sort_suffixes(
        text,
        40,
        8,
        ScratchAllocator(str(tmp_path), memory_bytes=1 << 14, batch=1 << 12),
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(actual, expected)
    assert peak_bytes < text.nbytes / 2
    assert not list(tmp_path.iterdir())

"""Executor-side operations on a token-group matrix: build groups, bound overlaps and verify candidate pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm import arrays
from footfall.llm.similarity import Similarity

GROUP_SCHEMA = """group long, family long, typical long, doc_ids array<long>, sizes array<long>, tokens array<long>,
    holders binary, long_prefixes array<long>, short_prefixes array<long>"""
LINK_SCHEMA = "a long, b long, intersection long, union long"

_TOKENS_PER_BATCH = 1 << 13


class _Group(NamedTuple):
    """A group's members, the sorted union of their shared tokens, and a membership bitmap for each token."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray

    def holders_of(self, token_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the given rows of the token-by-member matrix, unpacked in batches of bounded size."""
        for start in range(0, len(token_indices), _TOKENS_PER_BATCH):
            yield np.unpackbits(
                self.holders[token_indices[start : start + _TOKENS_PER_BATCH]],
                axis=1,
                count=len(self.sizes),
            )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[arrays.run_start_mask(sorted_values)]


def build_groups(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Convert ``members`` lists to ``GROUP_SCHEMA`` rows. Each member's shared tokens must be sorted rarest first.

    Prefix filtering applies: two sets can match only if the larger's long prefix overlaps the smaller's short prefix.
    """
    for batch in batches:
        members, group_offsets = batch["members"].flatten(), arrays.lengths_to_offsets(
            batch["members"].value_lengths().to_numpy()
        )
        doc_ids, sizes, rarest = (
            members.field(name).to_numpy() for name in ("doc_id", "size", "rarest")
        )
        all_tokens, offsets = arrays.flatten(members.field("tokens"))
        min_overlap = similarity.least_common(sizes)
        min_overlap_with_larger = similarity.least_common_with_larger(sizes)
        unions = []
        bitmaps = []
        long_prefixes = []
        short_prefixes = []
        for start, end in zip(group_offsets[:-1], group_offsets[1:]):
            tokens = all_tokens[offsets[start] : offsets[end]]
            member_indices = arrays.offsets_to_row_indices(offsets[start : end + 1])
            union, token_indices = np.unique(tokens, return_inverse=True)
            matrix = np.zeros((len(union), end - start), bool)
            matrix[token_indices, member_indices] = True
            suffix_lengths = offsets[start + member_indices + 1] - np.arange(
                offsets[start], offsets[end]
            )
            unions.append(union)
            bitmaps.append(np.packbits(matrix, axis=1).tobytes())
            long_prefixes.append(
                _distinct(tokens[suffix_lengths >= min_overlap[start + member_indices]])
            )
            short_prefixes.append(
                _distinct(
                    tokens[
                        suffix_lengths
                        >= min_overlap_with_larger[start + member_indices]
                    ]
                )
            )
        yield pa.record_batch(
            {
                "group": batch["group"],
                "family": batch["family"],
                "typical": np.maximum.reduceat(rarest, group_offsets[:-1]),
                "doc_ids": arrays.list_array(doc_ids, group_offsets),
                "sizes": arrays.list_array(sizes, group_offsets),
                "tokens": pa.array(unions, pa.list_(pa.int64())),
                "holders": pa.array(bitmaps, pa.binary()),
                "long_prefixes": pa.array(long_prefixes, pa.list_(pa.int64())),
                "short_prefixes": pa.array(short_prefixes, pa.list_(pa.int64())),
            }
        )


def _read_groups(column: pa.StructArray) -> Iterator[_Group | None]:
    for row in column:
        if row.is_valid:
            doc_ids, sizes, tokens = (
                row[name].values.to_numpy() for name in ("doc_ids", "sizes", "tokens")
            )
            bitmaps = np.frombuffer(row["holders"].as_buffer(), np.uint8).reshape(
                len(tokens), -1
            )
            yield _Group(doc_ids, sizes, tokens, bitmaps)
        else:
            yield None


def open_groups(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield ``LINK_SCHEMA`` rows for the matching pairs between each ``group`` and its ``queries``.

    If ``queries`` is null, the group is matched against itself. ``spanning`` links connect each member to the
    smallest id in its connected component and carry no intersection or union sizes.
    """
    for batch in batches:
        buffer, num_buffered = [], 0
        for row_number, (queries, group) in enumerate(
            zip(_read_groups(batch["queries"]), _read_groups(batch["group"])), 1
        ):
            links = _find_matches(queries or group, group, similarity)
            buffer.append(
                _spanning_links(links) if spanning and links.shape[1] > 2 else links
            )
            num_buffered += buffer[-1].shape[1]
            if num_buffered >= _TOKENS_PER_BATCH or row_number == len(batch):
                yield pa.record_batch(
                    list(np.concatenate(buffer, axis=1)),
                    ["a", "b", "intersection", "union"],
                )
                buffer, num_buffered = [], 0


def _find_candidate_members(
    group: _Group, common_token_indices: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return the indices of members whose overlap with another group's token union is large enough for a match."""
    overlap_bounds = sum(
        membership.sum(axis=0, dtype=np.int64)
        for membership in group.holders_of(common_token_indices)
    )
    return np.flatnonzero(overlap_bounds >= similarity.least_common(group.sizes))


def _find_matches(queries: _Group, group: _Group, similarity: Similarity) -> np.ndarray:
    _, query_token_indices, group_token_indices = np.intersect1d(
        queries.tokens, group.tokens, assume_unique=True, return_indices=True
    )
    query_candidates = _find_candidate_members(queries, query_token_indices, similarity)
    if not len(query_candidates):
        return np.zeros((4, 0), np.int64)
    group_candidates = (
        query_candidates
        if queries is group
        else _find_candidate_members(group, group_token_indices, similarity)
    )
    overlaps = np.zeros((len(query_candidates), len(group_candidates)), np.int64)
    for left, right in zip(
        queries.holders_of(query_token_indices), group.holders_of(group_token_indices)
    ):
        overlaps += (
            left[:, query_candidates].T.astype(np.float32)
            @ right[:, group_candidates].astype(np.float32)
        ).astype(np.int64)
    is_match = similarity.matches(
        overlaps, queries.sizes[query_candidates, None], group.sizes[group_candidates]
    )
    rows, columns = np.nonzero(np.triu(is_match, 1) if queries is group else is_match)
    a = query_candidates[rows]
    b = group_candidates[columns]
    intersection_sizes = overlaps[rows, columns]
    ids = queries.doc_ids[a], group.doc_ids[b]
    return np.stack(
        [
            np.minimum(*ids),
            np.maximum(*ids),
            intersection_sizes,
            queries.sizes[a] + group.sizes[b] - intersection_sizes,
        ]
    )


def _spanning_links(links: np.ndarray) -> np.ndarray:
    doc_ids = _distinct(links[:2].ravel())
    component_ids = doc_ids[
        arrays.min_component_labels(len(doc_ids), *np.searchsorted(doc_ids, links[:2]))
    ]
    return np.stack([component_ids, doc_ids, *np.zeros((2, len(doc_ids)), np.int64)])[
        :, component_ids != doc_ids
    ]

"""Vectorised word tokenisation and n-gram hashing for batches of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    sliding_uint64,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

_SEPARATOR, _LETTER, _SINGLE = 0, 1, 2
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_classes(
    separators: bytes, *extra_classes: bytes, singles: bytes = b""
) -> bytes:
    """Build the lookup table that maps each byte to its character class for tokenisation.

    A word is a run of bytes of the same class, or one byte from ``singles``; ``separators`` belong to no word.
    Each entry in ``extra_classes`` defines its own class, and all unlisted bytes share a default class.
    """
    classes = bytearray([_LETTER] * 256)
    for class_id, members in [
        (_SEPARATOR, separators),
        (_SINGLE, singles),
        *enumerate(extra_classes, _SINGLE + 1),
    ]:
        for member in members:
            classes[member] = class_id
    return bytes(classes)


@dataclass(frozen=True)
class Words:
    """Tokenised texts: each word's start and end offsets in ``data``, and the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: bytes, lower: bool = False) -> "Words":
        """Tokenise binary ``texts`` using a :func:`build_byte_classes` table, optionally lowercasing A-Z first."""
        data, text_offsets = flatten(texts)
        content = data.tobytes().lower() if lower else data.tobytes()
        class_ids = np.frombuffer(content.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = (class_ids[1:] != class_ids[:-1]) | (
            class_ids[1:] == _SINGLE
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_idx = np.flatnonzero(class_ids[boundaries[:-1]] != _SEPARATOR)
        starts = boundaries[word_idx]
        return cls(
            np.frombuffer(content, np.uint8),
            starts,
            boundaries[word_idx + 1],
            np.searchsorted(starts, text_offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def strings(self, indices: np.ndarray | None = None) -> pa.BinaryArray:
        """Return the words at ``indices``, or all words by default."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_array(self.data, boundaries).take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lanes = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = (
            mix64(lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_lane_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_lane_counts)
        byte_offsets = 8 * concat_ranges(1, extra_lane_counts)
        content = (
            lanes[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(content + mix64(byte_offsets)))
        return hashes


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram of ``width`` words within each text. Return the hashes and each text's offset into them.

    With ``keep_short``, a non-empty text with fewer than ``width`` words produces one hash of all its words.
    """
    multipliers = mix64(np.arange(1, width + 1)) | 1
    word_counts = np.diff(offsets)
    sums = np.zeros(len(hashes), np.uint64)
    for position, multiplier in enumerate(multipliers[: len(hashes)]):
        terms = hashes * multiplier
        terms[concat_ranges(offsets[:-1], np.minimum(word_counts, position))] = 0
        sums[: len(sums) - position] += terms[position:]
    ngram_counts = np.maximum(word_counts - width + 1, (word_counts > 0) & keep_short)
    return mix64(sums[concat_ranges(offsets[:-1], ngram_counts)]), lengths_to_offsets(
        ngram_counts
    )

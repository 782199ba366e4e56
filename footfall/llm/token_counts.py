"""Count greedy WordPiece tokens in linear time without materializing them.

This is a count-only version of LinMaxMatch (Song et al., EMNLP 2021). When the vocabulary trie has no edge for the
next byte, a failure link points to the node for the suffix left after popping the longest matching pieces. Each link
stores the number of pieces popped, so no byte is read twice.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from footfall.llm import arrays
from footfall.llm.corpus import read_corpus_table, utf8
from footfall.llm.vocabulary import SPACE_MARK, Trie, read_piece_model, vocabulary_path
from footfall.llm.words import WHITE_SPACE, Words, build_byte_classes

# WordPiece prefix for a piece that continues a word.
CONTINUATION = "##"

_WORD_START, _WORD_MIDDLE = 0, 1
_ALPHABET = build_byte_classes(WHITE_SPACE, singles=punctuation.encode())
_WORD_CACHE_SIZE = 1 << 18
_BATCH_BYTES = 4 << 20


def read_word_pieces(path: str | None = None) -> list[str]:
    """Read a WordPiece vocabulary (one piece per line), or convert a SentencePiece ``.model`` to that format.

    SentencePiece pieces with a leading space start a word and the rest are continuations. Single characters are both.
    """
    vocab_file = vocabulary_path(path)
    if vocab_file.suffix != ".model":
        return list(filter(None, vocab_file.read_text("utf-8").split("\n")))
    pieces = [
        piece.piece
        for piece in read_piece_model(vocab_file).pieces
        if piece.type == piece.NORMAL
    ]
    start_pieces = [
        piece.lstrip(SPACE_MARK)
        for piece in pieces
        if piece.startswith(SPACE_MARK) or len(piece) == 1
    ]
    continuation_pieces = [
        CONTINUATION + piece for piece in pieces if not piece.startswith(SPACE_MARK)
    ]
    return list(dict.fromkeys(filter(None, start_pieces + continuation_pieces)))


class WordPieceCounter:
    """A vocabulary trie that stores a failure link and a count of popped pieces at each node."""

    def __init__(self, pieces: Iterable[str]):
        trie, terminal_nodes = Trie(roots=2), set()
        for piece in pieces:
            root = _WORD_MIDDLE if piece.startswith(CONTINUATION) else _WORD_START
            terminal_nodes.add(
                trie.add(piece.removeprefix(CONTINUATION).encode(), root)
            )
        self._children = trie.children
        self._failures: list[int | None] = [None] * len(trie.children)
        self._popped = [0] * len(trie.children)
        for parent, byte, child in trie.edges():
            if child in terminal_nodes:
                self._failures[child], self._popped[child] = _WORD_MIDDLE, 1
                continue
            node = self._failures[parent]
            pop_count = self._popped[parent]
            while node is not None and byte not in trie.children[node]:
                node, pop_count = self._failures[node], pop_count + self._popped[node]
            if node is not None:
                self._failures[child], self._popped[child] = (
                    trie.children[node][byte],
                    pop_count,
                )

    def count(self, word: bytes) -> int:
        """Return the longest-match-first piece count, or 0 if the word cannot be fully tokenized that way."""
        children = self._children
        failure_links = self._failures
        pop_counts = self._popped
        node, num_pieces = _WORD_START, 0
        for byte in word:
            while byte not in children[node]:
                node, num_pieces = failure_links[node], num_pieces + pop_counts[node]
                if node is None:
                    return 0
            node = children[node][byte]
        while node != _WORD_MIDDLE:
            node, num_pieces = failure_links[node], num_pieces + pop_counts[node]
            if node is None:
                return 0
        return num_pieces


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    ``n_unknown`` is the number of words that cannot be tokenized; each counts as one unknown token.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is its own word. Case is preserved. Null or
    empty text has counts of 0, and texts and words are never truncated. Rows are processed independently, so null ids
    and duplicate rows are preserved. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select("doc_id", utf8().alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, n_words long, n_tokens long, n_unknown long"
    return texts.mapInArrow(
        partial(
            _count_batches, shared=docs.sparkSession.sparkContext.broadcast(counter)
        ),
        schema,
    )


def _count_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    cached_count = lru_cache(_WORD_CACHE_SIZE)(shared.value.count)
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
        words = Words.of(batch["text"], _ALPHABET)
        encoded = words.strings().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(
            map(cached_count, distinct_words), np.int64, len(distinct_words)
        )[encoded.indices.to_numpy()]
        unknown_counts = arrays.row_sums(piece_counts == 0, words.offsets)
        counts = {
            "n_words": words.counts(),
            "n_tokens": arrays.row_sums(piece_counts, words.offsets) + unknown_counts,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **counts, "n_unknown": unknown_counts}
        )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count WordPiece tokens per document to estimate a training run's token budget before tokenizing."""
    counter = WordPieceCounter(read_word_pieces(vocabulary))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), counter)

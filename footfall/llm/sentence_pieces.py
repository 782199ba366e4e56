"""Encode text as SentencePiece token ids and decode ids back to text.

Encoding finds the highest-scoring segmentation in a single Viterbi pass. An Aho-Corasick automaton over the
vocabulary reads each character once, and its output links list the pieces ending at that position. Text is first
split between any two bytes that are never adjacent within a piece, which doesn't affect the result, so each task
encodes a distinct segment once and caches it.

Unigram models are scored with their own log probabilities. BPE models store only the merge order, so their pieces
are assigned Zipf probabilities by merge rank. The resulting ids are valid and decode to the same text with any
SentencePiece decoder, but may differ from those produced by BPE merging.
"""

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from footfall.llm import arrays
from footfall.llm.corpus import read_corpus_table, utf8
from footfall.llm.vocabulary import SPACE_MARK, Trie, read_piece_model, vocabulary_path

_Piece = ModelProto.SentencePiece

# SentencePiece scores an unknown character as its minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_ZIPF_OFFSET = 100
_SEGMENT_CACHE_SIZE = 1 << 18
_BATCH_BYTES = 2 << 20


def piece_scores(model: ModelProto) -> dict[int, float]:
    """Return the log probability of each normal or user-defined piece, keyed by id."""
    scores = {
        piece_id: piece.score
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == _Piece.NORMAL
    }
    if model.trainer_spec.model_type != TrainerSpec.UNIGRAM:
        zipf_weights = 1 / (np.arange(len(scores)) + _ZIPF_OFFSET)
        ranked_ids = sorted(scores, key=lambda piece_id: -scores[piece_id])
        scores = dict(
            zip(
                ranked_ids,
                np.log(zipf_weights / zipf_weights.sum()).astype(np.float32).tolist(),
            )
        )
    return scores | {
        piece_id: 0.0
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == _Piece.USER_DEFINED
    }


class PieceModel:
    """A vocabulary and its Aho-Corasick automaton. Models that normalise text are rejected to keep decoding lossless."""

    def __init__(self, model: ModelProto):
        normalizer = model.normalizer_spec
        trainer = model.trainer_spec
        if (
            normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "The model rewrites text before it splits it, which isn't supported"
            )
        self._prefix = b" " if normalizer.add_dummy_prefix else b""
        self._unknown_id = trainer.unk_id
        self._byte_ids = {}
        scores, self._surfaces = piece_scores(model), []
        for piece_id, piece in enumerate(model.pieces):
            surface = (
                piece.piece.replace(SPACE_MARK, " ").encode()
                if piece_id in scores
                else b""
            )
            if piece.type == _Piece.BYTE:
                surface = bytes.fromhex(piece.piece[3:5])
                self._byte_ids[surface[0]] = piece_id
            self._surfaces.append(
                trainer.unk_surface.encode()
                if piece.type == _Piece.UNKNOWN
                else surface
            )
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._build_automaton(scores)

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a ``.model`` file, defaulting to the one in ``TOKENIZER_DIR``."""
        return cls(read_piece_model(vocabulary_path(path)))

    def _build_automaton(self, scores: dict[int, float]) -> None:
        trie, pieces = Trie(), {}
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece_id, score in scores.items():
            surface = self._surfaces[piece_id]
            pieces[trie.add(surface.decode())] = len(surface.decode()), score, piece_id
            can_split[list(surface[:-1]), list(surface[1:])] = False
        self._children, self._may_cut = trie.children, can_split.ravel()
        self._failures = [0] * len(trie.children)
        # Each output is (length, score, id, link), where link is the output of the next shorter piece ending here.
        self._outputs = [None] * len(trie.children)
        for parent, character, child in trie.edges():
            fallback = self._failures[parent]
            while fallback and character not in trie.children[fallback]:
                fallback = self._failures[fallback]
            self._failures[child] = (
                trie.children[fallback].get(character, 0) if parent else 0
            )
            output_link = self._outputs[self._failures[child]]
            self._outputs[child] = (
                (*pieces[child], output_link) if child in pieces else output_link
            )

    def best_pieces(self, segment: bytes) -> bytes:
        """Return the ids of the best segmentation, packed as 32-bit integers. Ties prefer the longer final piece."""
        children = self._children
        failures = self._failures
        outputs = self._outputs
        text = segment.decode(errors="surrogateescape")
        state = 0
        path_scores = [0.0]
        backpointers = [None]
        for character in text:
            while state and character not in children[state]:
                state = failures[state]
            state = children[state].get(character, 0)
            best_score = path_scores[-1] + self._unknown_score
            best_piece = None
            output = outputs[state]
            while output:
                length, score, _, output_link = output
                if (path_score := path_scores[-length] + score) > best_score:
                    best_score, best_piece = path_score, output
                output = output_link
            path_scores.append(best_score)
            backpointers.append(best_piece)
        ids, end = array("i"), len(text)
        while end:
            if best_piece := backpointers[end]:
                ids.append(best_piece[2])
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[byte]
                    for byte in reversed(text[end - 1].encode(errors="surrogateescape"))
                )
            else:
                ids.append(self._unknown_id)
            end -= best_piece[0] if best_piece else 1
        return ids[::-1].tobytes()

    def encode(
        self, texts: pa.Array, encode_segment: Callable[[bytes], bytes] | None = None
    ) -> pa.ListArray:
        """Encode binary texts as token ids. ``encode_segment`` may be a cached version of :meth:`best_pieces`."""
        data, offsets = arrays.flatten(texts)
        if self._prefix:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], self._prefix[0])
            offsets = offsets + arrays.lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = arrays.binary_array(data, boundaries).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            list(map(encode_segment or self.best_pieces, distinct_segments)),
            pa.binary(),
        )
        ids, id_offsets = arrays.flatten(packed.take(segments.indices))
        return arrays.list_array(
            ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode lists of token ids to bytes. Control ids produce no output; invalid ids decode as the unknown token."""
        ids, offsets = arrays.flatten(token_ids)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        ).astype(np.int32, copy=False)
        data, piece_offsets = arrays.flatten(
            pa.array(self._surfaces, pa.binary()).take(ids)
        )
        texts = arrays.binary_array(data, piece_offsets[offsets])
        without_prefix = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(texts, self._prefix), without_prefix, texts)


def encode_texts(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per row. ``verify`` adds ``round_trip``, true if decoding is lossless.

    Null or empty texts have no tokens, and texts are never truncated. Out-of-vocabulary characters use byte fallback,
    or the unknown id if the model has no byte pieces. Rows are encoded independently, so null ids and duplicate
    rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", utf8().alias("text"))
    schema = (
        f"doc_id {texts.dtypes[0][1]}, n_tokens long, token_ids array<int>"
        + ", round_trip boolean" * verify
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(
        partial(_encode_batches, shared=broadcast_model, verify=verify), schema
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, verify: bool
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    cached_best_pieces = lru_cache(_SEGMENT_CACHE_SIZE)(model.best_pieces)
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
        ids = model.encode(batch["text"], cached_best_pieces)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "token_ids": ids,
        }
        yield pa.record_batch(
            columns
            | (
                {"round_trip": pc.equal(model.decode(ids), batch["text"])}
                if verify
                else {}
            )
        )


def decode_tokens(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``.

    A null list decodes to an empty string, a null or invalid id to the model's unknown token, and invalid UTF-8
    to the Unicode replacement character.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("binary")
    def decode_pieces(token_ids: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(token_ids)

    decoded = decode_pieces(coalesce(col("token_ids").cast("array<int>"), F.array()))
    return encoded.withColumn("text", make_valid_utf8(decoded.cast("string")))


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode every document as token ids and check that they decode to the original text."""
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"),
        PieceModel.load(vocabulary),
        verify=True,
    )

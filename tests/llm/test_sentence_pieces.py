import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from footfall.llm.sentence_pieces import (
    PieceModel,
    decode_tokens,
    encode_texts,
    piece_scores,
    sentencepiece_round_trip,
)
from footfall.llm.vocabulary import read_piece_model, vocabulary_path
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_same,
    documents,
    read_rows,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("vocabulary")


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def scores() -> dict[int, float]:
    return piece_scores(read_piece_model(vocabulary_path(None)))


@pytest.fixture(scope="module")
def unigram_library(scores) -> SentencePieceProcessor:
    """Build a reference tokenizer that runs SentencePiece's Viterbi search over the same pieces and scores."""
    model_proto = read_piece_model(vocabulary_path(None))
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    for token_id, score in scores.items():
        model_proto.pieces[token_id].score = score
    return SentencePieceProcessor(model_proto=model_proto.SerializeToString())


def assert_equivalent_scores(
    actual: list[int], expected: list[int], scores: dict[int, float]
) -> None:
    assert [token_id for token_id in actual if token_id not in scores] == [
        token_id for token_id in expected if token_id not in scores
    ]
    totals = [
        sum(scores.get(token_id, 0) for token_id in sequence)
        for sequence in (actual, expected)
    ]
    assert totals[0] >= totals[1] - 1e-9 and totals[0] == pytest.approx(
        totals[1], rel=1e-5
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("the rinaog.\n\tßé語😀1", max_size=40) | st.text(max_size=20))
def test_segmentation_is_optimal_and_lossless(model, scores, unigram_library, text):
    encoded = model.encode(pa.array([text.encode()]))
    assert model.decode(encoded).to_pylist() == [text.encode()]
    if "▁" not in text:
        assert_equivalent_scores(
            encoded[0].as_py(), unigram_library.encode(text), scores
        )


def test_edge_case_rows_round_trip(spark, model):
    rows = EDGE_CASE_ROWS + [(1, "a" * 200_000), (2, "  two words " * 300_000)]
    encoded_df = encode_texts(documents(spark, rows), model, verify=True)
    decoded_rows = collect_tuples(
        decode_tokens(encoded_df, model), "doc_id", "text", "round_trip"
    )
    assert_same(decoded_rows, [(doc_id, text or "", True) for doc_id, text in rows])
    assert (
        decode_tokens(encode_texts(documents(spark, []), model), model).collect() == []
    )


def test_decodes_null_special_and_invalid_token_ids(spark, model):
    rows = [(None,), ([1, 272, 2],), ([272, None, -1, 10**6],), ([3 + 0xFF],)]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "token_ids array<int>"), model
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "the",
        "the" + " ⁇ " * 3,
        "�",
    ]


def test_rejects_model_that_normalizes_text():
    model_proto = read_piece_model(vocabulary_path(None))
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="rewrites"):
        PieceModel(model_proto)


def test_job_matches_sentencepiece_library(spark, sample_dir, scores, unigram_library):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    result = collect_tuples(sentencepiece_round_trip(spark, sample_dir))
    assert len(result) == len(texts)
    for doc_id, n_tokens, token_ids, round_trip in result:
        assert (
            round_trip
            and n_tokens == len(token_ids)
            and unigram_library.decode(token_ids) == texts[doc_id]
        )
        assert_equivalent_scores(
            token_ids, unigram_library.encode(texts[doc_id]), scores
        )

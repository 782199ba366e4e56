import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from footfall.llm.token_counts import (
    WordPieceCounter,
    count_tokens,
    read_word_pieces,
    word_piece_counts,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_same,
    documents,
    read_rows,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("vocabulary")

WORD_PATTERN = re.compile(rf"[^\s{re.escape(string.punctuation)}]+|\S", re.ASCII)


def build_reference_wordpiece(pieces: list[str]) -> WordPiece:
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    return WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)


def reference_token_counts(rows: list[tuple]) -> list[tuple]:
    model = build_reference_wordpiece(read_word_pieces())
    results = []
    for doc_id, text in rows:
        words = WORD_PATTERN.findall(text or "")
        token_ids = [token.id for word in words for token in model.tokenize(word)]
        results.append((doc_id, len(words), len(token_ids), token_ids.count(0)))
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(
    starting=st.sets(st.text("abé", min_size=1, max_size=5), min_size=3),
    continuing=st.sets(st.text("abé", min_size=1, max_size=4), min_size=3),
    words=st.lists(st.text("abé", min_size=1, max_size=12), min_size=5),
)
def test_counts_match_greedy_longest_match_for_any_vocabulary(
    starting, continuing, words
):
    pieces = [*starting, *(f"##{piece}" for piece in continuing)]
    counter = WordPieceCounter(pieces)
    model = build_reference_wordpiece(pieces)
    for word in words:
        assert counter.count(word.encode()) == sum(
            token.id != 0 for token in model.tokenize(word)
        )


def test_edge_case_rows_match_reference_tokenizer(spark):
    counter = WordPieceCounter(read_word_pieces())
    assert_same(
        collect_tuples(count_tokens(documents(spark, EDGE_CASE_ROWS), counter)),
        reference_token_counts(EDGE_CASE_ROWS),
    )
    assert collect_tuples(count_tokens(documents(spark, [(1, None)]), counter)) == [
        (1, 0, 0, 0)
    ]
    assert count_tokens(documents(spark, []), counter).collect() == []


def test_counts_long_word_without_truncation_using_plain_text_vocabulary(
    spark, tmp_path
):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##aaa\n##aaaab\n")
    counter = WordPieceCounter(read_word_pieces(str(tmp_path / "vocab.txt")))
    rows = [(1, "a" * 600_002), (2, "a" * 600_000 + "c a")]
    assert_same(
        collect_tuples(count_tokens(documents(spark, rows), counter)),
        [(1, 1, 200_002, 0), (2, 2, 2, 1)],
    )


def test_job_matches_reference_tokenizer(spark, sample_dir):
    expected = reference_token_counts(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same(collect_tuples(word_piece_counts(spark, sample_dir)), expected)

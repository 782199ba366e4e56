"""Corpus pipeline: quality filtering, line and document deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. See the underlying
operators for how nulls, duplicate rows and other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from footfall.llm.corpus import read_corpus_table, stored
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.line_dedup import keep_new_lines
from footfall.llm.quality import filter_by_quality_score, train_quality_model
from footfall.llm.sentence_pieces import PieceModel, encode_texts


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset; keep all if none are labelled.

    Each row is scored independently, including rows with null or empty text.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality_score(docs, model) if model.weights.any() else docs


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents with no lines left, and recompute ``n_chars`` if present.

    Rows with null or empty text or a null id pass through unchanged. Duplicate rows get the same result.
    """
    deduped = keep_new_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with no words or a null id are never clustered. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Rows are checked independently; null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they round-trip to its text. Null and empty texts have no tokens."""
    return encode_texts(docs, PieceModel.load(), verify=True)


STAGES = [
    ("quality classifier", filter_by_quality),
    ("line dedup", deduplicate_lines),
    ("n-gram Jaccard join", deduplicate_documents),
    ("benchmark decontamination", decontaminate),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir)).frame
    return docs

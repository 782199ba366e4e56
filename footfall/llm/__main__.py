"""CLI entry point for the corpus jobs: ``python -m footfall.llm JOB --data FOLDER [options]``."""

from footfall.cli import main
from footfall.llm.decontamination import benchmark_decontamination
from footfall.llm.embedding_dedup import embedding_near_dedup
from footfall.llm.jaccard_join import ngram_jaccard_join
from footfall.llm.line_dedup import line_dedup
from footfall.llm.quality import quality_scores
from footfall.llm.sentence_pieces import sentencepiece_round_trip
from footfall.llm.sharding import document_shards
from footfall.llm.substring_dedup import suffix_array_dedup
from footfall.llm.token_counts import word_piece_counts
from footfall.llm.warc import warc_round_trip

JOBS = [
    warc_round_trip,
    quality_scores,
    line_dedup,
    suffix_array_dedup,
    ngram_jaccard_join,
    embedding_near_dedup,
    benchmark_decontamination,
    word_piece_counts,
    sentencepiece_round_trip,
    document_shards,
]

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})

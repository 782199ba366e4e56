"""Remove near-duplicate lines with an exact set-similarity join, using only built-in Spark functions.

The join is PPJoin (Xiao, Wang, Lin and Yu, WWW 2008). Each line's tokens are sorted by ascending frequency, and
candidate pairs must pass the prefix filter (a shared token in both prefixes), the length filter (similar set
sizes) and the positional filter (enough tokens after the shared one). They are then verified on the full sets.

Two prefilters shrink the join without losing matches: lines with identical words are deduplicated to their first
occurrence, and lines that provably overlap too little with any other are pruned. Matching then runs in two passes
to avoid a pair explosion in large near-duplicate clusters: each line is first compared with two likely matches per
common token, and only the lines still unmatched are joined against their tokens' full posting lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    least,
    min_by,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from footfall.llm.corpus import (
    document_id,
    join_annotations,
    read_corpus_table,
    salted_join,
    stored,
    unwrap_documents,
)
from footfall.llm.similarity import Similarity
from footfall.operators.frames import union_by_name
from footfall.operators.skew import find_hot_keys, lookup
from footfall.workspace import Snapshot, table_snapshot

_LINE_KEY = ["doc_id", "line_no"]
_OTHER_LINE_KEY = ["other_doc_id", "other_line_no"]
_POSTING_COLUMNS = [*_LINE_KEY, "size", "position", "previous"]

# A token's rank packs its line frequency into the high bits and this many bits of its hash into the low bits.
_HASH_BITS = 44
_COMMON_TOKEN_FREQUENCY = 8


def remove_repeated_lines(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add their zero-based line numbers as ``removed_lines``.

    Texts are split into lines on line feeds, and lines into words on spaces, tabs and carriage returns. A line's
    tokens are its distinct lowercased word shingles, compared by 64-bit hash; a line shorter than a shingle is one
    token. A line is removed if it matches any earlier input line, ordered by ``doc_id`` and line number.

    Blank lines, null or empty texts, and rows with a null id are unchanged and never match. Rows that share an id
    are evaluated together, so a line number is removed from all of them or none; a duplicate row doesn't match
    itself. Texts and lines are never truncated, and empty input produces empty output.
    """
    return unwrap_documents(
        _mark_duplicate_lines(docs, similarity),
        text=col("kept"),
        removed_lines=col("removed"),
    )


def keep_new_lines(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but add no column and drop documents whose words were all removed."""
    return unwrap_documents(
        _mark_duplicate_lines(docs, similarity).where("NOT emptied"), text=col("kept")
    )


def _mark_duplicate_lines(docs: DataFrame, similarity: Similarity) -> DataFrame:
    line_numbers = sort_array(collect_set("line_no")).alias("removed")
    removed = table_snapshot(
        _find_duplicate_lines(docs, similarity).groupBy("doc_id").agg(line_numbers)
    )
    lines = join_annotations(docs, removed, "left").selectExpr(
        "doc",
        "coalesce(removed, array()) AS removed",
        r"if(removed IS NULL, NULL, split(doc.text, '\n')) AS lines",
    )
    retained_indices = "array_except(sequence(0, size(lines) - 1), removed)"
    deduped_text = rf"if(lines IS NULL, doc.text, array_join(transform({retained_indices}, number -> lines[number]), '\n'))"
    # Use a generator so the text is evaluated once; a filter on a plain projection would re-evaluate it.
    rewritten = lines.selectExpr(
        "doc", "removed", f"explode_outer(array({deduped_text})) AS kept"
    )
    return rewritten.withColumn(
        "emptied", expr(f"size(removed) > 0 AND ({_has_words('kept')}) IS FALSE")
    )


def _has_words(text_expr: str) -> str:
    return rf"trim(LEADING ' \t\r\n' FROM {text_expr}) <> ''"


def _find_duplicate_lines(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of each line to remove."""
    sketches = table_snapshot(_build_sketches(docs, similarity))
    sort_key = col("doc_id").cast("decimal(20,0)") * (1 << 32) + col("line_no")
    groups = sketches.frame.groupBy("wording", "least").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    first_occurrences = table_snapshot(groups.where("copies > 1").drop("copies"))
    lines = lookup(
        sketches, first_occurrences, ["wording", "least"], "left", spread_by=["line_id"]
    )
    is_duplicate = col("first").isNotNull() & (sort_key > col("first"))
    token_sets = table_snapshot(
        _build_token_sets(
            docs,
            _find_candidate_lines(lines.where(~is_duplicate), similarity),
            similarity,
        )
    ).frame
    matches = _find_later_duplicates(
        stored(_build_prefix_postings(token_sets, similarity)), token_sets, similarity
    )
    return union_by_name(lines.where(is_duplicate).select(*_LINE_KEY), matches)


def _with_tokens(lines: DataFrame, width: int) -> DataFrame:
    """Return non-blank lines with ``wording`` (a hash of all words) and ``tokens`` (distinct shingle hashes)."""
    normalized = r"if(contains(line, '\t') OR contains(line, '\r'), regexp_replace(line, '[\t\r]', ' '), line)"
    word_hashes = (
        f"transform(split(lower({normalized}), ' '), word -> xxhash64(word)) AS words"
    )
    lines = lines.where(_has_words("line")).selectExpr(*_LINE_KEY, word_hashes)
    lines = lines.selectExpr(*_LINE_KEY, "array_remove(words, xxhash64('')) AS words")
    padded = f"if(size(words) < {width}, concat(words, array_repeat(0L, {width} - size(words))), words)"
    lines = lines.selectExpr(
        *_LINE_KEY, "xxhash64(words) AS wording", f"{padded} AS run1"
    )
    # Build longer n-gram hashes from shorter ones to reduce the number of passes over the array.
    length = 1
    while length < width:
        step = 1 << min(length, width - length).bit_length() - 1
        shifted = f"slice(run{step}, {length + 1}, size(run{step}))"
        combined = f"zip_with(run{length}, {shifted}, (head, tail) -> coalesce(head ^ (tail >>> {length}), 0L))"
        length += step
        lines = lines.withColumn(f"run{length}", expr(combined))
    tokens = f"array_distinct(slice(run{width}, 1, size(run{width}) - {width - 1})) AS tokens"
    return lines.selectExpr(
        *_LINE_KEY, "wording", tokens, "monotonically_increasing_id() AS line_id"
    )


def _extra_token_count(size_expr: str) -> str:
    """Return SQL for the number of sketch tokens beyond the prefix, added to filter out coincidental overlaps."""
    return f"int(1 + {size_expr} DIV 40)"


def _build_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each non-blank line with a bottom-k ``sketch`` of its smallest token hashes."""
    lines = docs.select(
        document_id(), posexplode(split("text", "\n")).alias("line_no", "line")
    )
    sketch_size = f"size(tokens) - {similarity.least_common_sql('size(tokens)')} + 1 + {_extra_token_count('size(tokens)')}"
    return _with_tokens(
        lines.where("doc_id IS NOT NULL"), similarity.shingle_words
    ).selectExpr(
        *_LINE_KEY,
        "line_id",
        "wording",
        "array_min(tokens) AS least",
        "size(tokens) AS size",
        f"slice(sort_array(tokens), 1, {sketch_size}) AS sketch",
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose ``token`` is in multiple lines, counted in ``holders``. Hot tokens use partial aggregation."""
    hot_dfs = []
    if hot_keys := find_hot_keys(postings, ["token"]):
        postings, hot_postings = postings.where(
            ~hot_keys.contains_row()
        ), table_snapshot(postings.where(hot_keys.contains_row()))
        hot_dfs.append(
            lookup(
                hot_postings,
                hot_postings.frame.groupBy("token").agg(count("*").alias("holders")),
                ["token"],
            )
        )
    with_counts = postings.withColumn(
        "holders", count("*").over(Window.partitionBy("token"))
    )
    return union_by_name(with_counts, *hot_dfs).where("holders > 1")


def _find_candidate_lines(lines: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the keys of lines that may have a match.

    The prefixes of matching lines overlap under any fixed token order, and with k extra tokens they share at least
    k + 1. This step only counts shared tokens and generates no pairs, so ordering by hash is sufficient.
    """
    shared = (
        _filter_shared_postings(
            lines.select(explode("sketch").alias("token"), "line_id")
        )
        .groupBy("line_id")
        .count()
    )
    min_overlap = similarity.least_common_sql("size")
    has_enough_overlap = (
        f"count >= least({min_overlap}, 1 + {_extra_token_count(min_overlap)})"
    )
    return (
        lines.join(shared.hint("shuffle_hash"), "line_id")
        .where(has_enough_overlap)
        .select(*_LINE_KEY)
    )


def _build_token_sets(
    docs: DataFrame, line_keys: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the lines in ``line_keys`` with their distinct shingle hashes as ``tokens``."""
    line_numbers = stored(
        line_keys.groupBy("doc_id").agg(collect_set("line_no").alias("numbers"))
    )
    texts = join_annotations(docs.select("doc_id", "text"), line_numbers, "inner")
    lines = texts.selectExpr("doc_id", "numbers", r"split(doc.text, '\n') AS lines")
    lines = lines.selectExpr(
        "doc_id",
        "inline(transform(numbers, n -> (n AS line_no, get(lines, n) AS line)))",
    )
    return _with_tokens(lines, similarity.shingle_words).drop("wording")


def _build_prefix_postings(token_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a posting for each shared token in a line's prefix, with its ``position`` by ascending frequency."""
    max_frequency = (1 << 63 - _HASH_BITS) - 1
    rank = f"shiftleft(least(holders, {max_frequency}), {_HASH_BITS}) | coalesce(token >>> {64 - _HASH_BITS}, 0) AS rank"
    shared = _filter_shared_postings(
        token_sets.selectExpr("explode(tokens) AS token", "line_id")
    ).selectExpr("line_id", rank)
    ranked = (
        shared.repartition("line_id")
        .groupBy("line_id")
        .agg(sort_array(collect_list("rank")).alias("ranks"))
    )
    lines = token_sets.selectExpr(
        "line_id", *_LINE_KEY, "bigint(size(tokens)) AS size"
    ).join(ranked, "line_id")
    # Tokens unique to a line sort first, so only their count matters.
    prefix = f"slice(ranks, 1, greatest(size(ranks) - {similarity.least_common_sql('size')} + 1, 0))"
    return lines.selectExpr("*", f"posexplode({prefix}) AS (i, token)").selectExpr(
        "token",
        *_LINE_KEY,
        "size",
        "size - size(ranks) + i AS position",
        "get(ranks, i - 1) AS previous",
    )


def _find_later_duplicates(
    postings: Snapshot, token_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the keys of lines whose token set matches that of an earlier line."""
    others = postings.frame.select(
        "token", *(col(name).alias(f"other_{name}") for name in _POSTING_COLUMNS)
    )
    is_common = col("token") >= _COMMON_TOKEN_FREQUENCY << _HASH_BITS
    likely_matches = _select_likely_matches(others.where(is_common), similarity)
    likely_pairs = salted_join(
        postings.frame.where(is_common), likely_matches, ["token"], spread_by=_LINE_KEY
    )
    matched = table_snapshot(
        _verify_candidates(
            likely_pairs.where(_may_match(similarity)), token_sets, similarity
        )
    )

    unmatched = lookup(postings, matched, _LINE_KEY, "left_anti")
    # Skip pairs that also share the previous token, since they were already generated for it.
    is_first_overlap = col("previous").isNull() | ~col("previous").eqNullSafe(
        col("other_previous")
    )
    pairs = salted_join(others, unmatched, ["token"], spread_by=_OTHER_LINE_KEY).where(
        _may_match(similarity) & is_first_overlap
    )
    return union_by_name(
        matched.frame, _verify_candidates(pairs, token_sets, similarity)
    )


def _select_likely_matches(others: DataFrame, similarity: Similarity) -> DataFrame:
    """For each token, select the line with the fewest rarer tokens (the likely original) and the earliest similar line."""
    size = col("other_size")
    is_typical = similarity.matches(size - col("other_position"), size, size)
    line = struct(*_OTHER_LINE_KEY, "other_position", "other_size")
    original = min_by(line, struct("other_position", *_OTHER_LINE_KEY))
    earliest = F.min(when(is_typical, line))
    selected = others.groupBy("token").agg(
        array_distinct(array(original, coalesce(earliest, original))).alias("both")
    )
    return selected.select("token", inline("both"))


def _may_match(similarity: Similarity) -> Column:
    """Build a predicate that checks the other line is earlier and passes the length and positional filters."""
    size = col("size")
    other_size = col("other_size")
    max_overlap = least(size - col("position"), other_size - col("other_position"))
    return (
        expr(
            "other_doc_id < doc_id OR other_doc_id = doc_id AND other_line_no < line_no"
        )
        & similarity.matches(least(size, other_size), size, other_size)
        & similarity.matches(max_overlap, size, other_size)
    )


def _verify_candidates(
    candidates: DataFrame, token_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    pairs = table_snapshot(candidates.select(*_LINE_KEY, *_OTHER_LINE_KEY).distinct())
    left = lookup(token_sets.select(*_LINE_KEY, "tokens"), pairs, _LINE_KEY)
    right = lookup(
        token_sets.select(*_LINE_KEY, "tokens").toDF(*_OTHER_LINE_KEY, "other_tokens"),
        pairs,
        _OTHER_LINE_KEY,
    )
    overlap = F.size(array_intersect("tokens", "other_tokens")).cast("long")
    is_match = similarity.matches(
        overlap, F.size("tokens").cast("long"), F.size("other_tokens")
    )
    return (
        left.join(right, [*_LINE_KEY, *_OTHER_LINE_KEY])
        .where(is_match)
        .select(*_LINE_KEY)
        .distinct()
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip boilerplate and copied paragraphs by removing near-duplicates of earlier lines from every document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)

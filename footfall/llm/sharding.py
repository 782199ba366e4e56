"""Assign documents to shards with jump consistent hashing (Lamping and Veach, 2014), using only built-in functions.

The assignment depends only on the key and the shard count, so no hash ring or lookup table is needed. Adding a
shard moves a proportional share of keys to the new shard and moves none between existing shards.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    raise_error,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from footfall.llm.corpus import read_corpus_table, unwrap_documents, utf8
from footfall.operators.skew import lookup
from footfall.session import get_shuffle_partitions
from footfall.workspace import table_snapshot

# Multiplier of the 64-bit linear congruential generator (LCG) in the published algorithm.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 0xFFFFFFFF
# A key needs about ln(shards) jumps; the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128
_RANGES_PER_PARTITION = 16


def jump_hash(key: Column, shards: int) -> Column:
    """Return the zero-based shard for a 64-bit key, matching other jump consistent hash implementations."""
    if not 0 < shards < 1 << 31:
        raise ValueError("The number of shards must be a positive 32-bit number")
    # Spark arithmetic raises on overflow, so the LCG operates on 32-bit halves with a signed low factor.
    high_factor = (_MULTIPLIER >> 32) + 1
    low_factor = (_MULTIPLIER & _LOW_32_MASK) - (1 << 32)

    def low_bits(value: Column) -> Column:
        return value.bitwiseAND(_LOW_32_MASK)

    def build_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        product = state.low * low_factor + 1
        high = low_bits(
            shiftright(product, 32)
            + low_bits(state.high * low_factor)
            + low_bits(state.low * high_factor)
        )
        target = floor(
            (state.target + 1) * (float(1 << 31) / (shiftright(high, 1) + 1))
        )
        return when(
            state.target < shards,
            build_state(high, low_bits(product), state.target, target),
        ).otherwise(state)

    def extract_shard(state: Column) -> Column:
        return when(state.target >= shards, state.shard.cast("int")).otherwise(
            raise_error("Too many jumps")
        )

    zero = lit(0).cast("long")
    initial_state = build_state(shiftrightunsigned(key, 32), low_bits(key), zero, zero)
    return aggregate(
        sequence(lit(1), lit(min(shards, _MAX_JUMPS))),
        initial_state,
        jump,
        extract_shard,
    )


def shard_of(key: Column | str, shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so numeric type widening doesn't change it."""
    return jump_hash(
        xxhash64((col(key) if isinstance(key, str) else key).cast("string")), shards
    )


def assign_shards(
    df: DataFrame, shards: int, key: str = "doc_id", tie_break: str | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of ``key`` and ``tie_break``, giving each shard a deterministic pseudorandom order.
    Rows are numbered within ranges of that hash, so no task sorts an entire shard.

    Rows with equal keys share a shard, as do rows with null keys. Every row gets a unique slot, but the order is
    undefined when ``tie_break`` is also equal. No other column is read, and empty input produces empty output.
    """
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    range_bits = max(1, (num_ranges // shards).bit_length())
    sharded = df.select(
        struct("*").alias("doc"),
        col(key).alias("key"),
        shard_of(key, shards).alias("shard"),
        xxhash64(
            lit("slot"), col(key).cast("string"), *filter(None, [tie_break])
        ).alias("order"),
    ).withColumn("range", shiftright("order", 64 - range_bits))
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - col(
        "count"
    )
    offsets = table_snapshot(
        sharded.groupBy("shard", "range")
        .count()
        .select("shard", "range", offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("order", "key")
    )
    numbered = lookup(
        sharded, offsets, ["shard", "range"], spread_by=["order"]
    ).withColumn("number", row_number)
    return unwrap_documents(
        numbered, shard=col("shard"), slot=col("before") + col("number") - 1
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a stable training shard and slot, and report its shard if one more shard were added."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_metadata = docs.select(
        "doc_id",
        (octet_length(utf8()).cast("long") + 1).alias("size"),
        crc32(utf8()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(doc_metadata, shards, tie_break="text_crc32")
    return sharded.withColumn("grown_shard", shard_of("doc_id", shards + 1))

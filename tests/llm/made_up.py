"""Small synthetic corpora for tests; none of the text is real."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "version",
    "count",
    "size",
    "tokens",
    "words",
    "lines",
    "spans",
    "block",
    "key",
    "first",
    "_salt",
]

EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n "),
    (9004, "solo"),
    (9005, " SOLO\n"),
    (9006, "Größe 크기 😀 ▁mark \x00nul"),
    (-(2**63), "the least id holds these eight words here and then some more of them"),
    (2**63 - 1, "the least id holds these eight words here and then some more of them"),
    (None, "the least id holds these eight words here and then some more of them"),
    (None, None),
    (9007, "a row that comes twice, word for word and byte for byte, with one id"),
    (9007, "a row that comes twice, word for word and byte for byte, with one id"),
]


def words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "Ne",
        "ü",
        "st",
        "ra",
        "tion",
        "ße",
        "or",
        "an",
        "the",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = words(
            rng, rng.choice([0, 1, 1, 2]) or len(tokens) == 1
        )
    return " ".join(tokens)


def generate_corpus(seed: int = 1, family: int = 30) -> list[Row]:
    """Generate originals, edited copies, a cluster of ``family`` near-duplicates, boilerplate, long texts and edge cases."""
    rng = random.Random(seed)
    boilerplate = [generate_text(rng, length) for length in (2, 9, 30)]
    originals = [
        "\n".join(
            [generate_text(rng, rng.choice([3, 12, 45, 90])) for _ in range(3)]
            + rng.sample(boilerplate, index % 3)
        )
        for index in range(40)
    ]
    texts = originals + [
        apply_random_edits(rng, rng.choice(originals[:20]), n_edits)
        for n_edits in [0, 1, 2, 3, 4, 6, 9] * 6
    ]
    texts += [apply_random_edits(rng, texts[-index], 3) for index in range(1, 15)] + [
        originals[0].upper(),
        *boilerplate * 2,
    ]
    base_text = generate_text(rng, 100)
    long_text = generate_text(rng, 30_000)
    texts += [
        apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(family)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 20),
        "ab " * 3000,
        "ab " * 2000 + "c" * 5000,
        "c" * 4000,
    ]
    return list(zip(rng.sample(range(9000), len(texts)), texts)) + EDGE_CASE_ROWS


def documents(
    spark: SparkSession, rows: list[Row], id_column: str = "doc_id"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in df.select(*columns or df.columns).toArrow().to_pylist()
    ]


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(sorted(actual, key=repr), sorted(expected, key=repr)):
        assert row == expected_row, f"{row!r:.300} != {expected_row!r:.300}"


def assert_extra_columns_intact(df: DataFrame) -> None:
    assert df.select(*CONFLICTING_COLUMNS).first().asDict() == {
        name: {name: 1} for name in CONFLICTING_COLUMNS
    }

"""Small synthetic test corpora generated from random syllables."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plyflow.llm.queries import TABLE_SCHEMAS
from tests.support import make_arrow_table, make_df

TEXTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba be di do fu ga ke li mo nu pa qui ré sö ti vu wa xe yo zu 雨 🙂".split()
# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "variant start end data size owner batch shard spans label leader component node load row token address digest "
    "payload original weight count block a.b"
).split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_repetitive_corpus(seed: int = 0) -> list[tuple]:
    """Generate a corpus with exact duplicates, near duplicates, periodic and long texts, and edge cases.

    A third of the documents share one passage.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 70)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 6000)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "two words",
        "Two\x0bwords\x0c",
        "ÉCOLE",
        "École",
        "a\x00b \u00a0 c",
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 25),
        "ha " * 3000,
        "ha " * 120,
        "x" * 4000,
        "y" + "x" * 70,
    ]
    texts += [base_text] * 12 + [
        apply_random_edits(rng, base_text, rng.randint(1, 14)) for _ in range(50)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 25))} {passage}\n{generate_text(rng, rng.randint(0, 25))}"
        for _ in range(60)
    ]
    texts += [generate_text(rng, rng.randint(1, 120)) for _ in range(30)]
    texts += [
        passage.replace(" ", "\t\n"),
        *(" ".join(passage.split()[:count]) for count in (49, 50, 51)),
    ]
    rows = list(zip(rng.sample(range(-200, 2**40), len(texts)), texts))
    return [
        *rows,
        rows[20],
        (rows[21][0], generate_text(rng, 80)),
        (None, base_text),
        (None, None),
        (-(2**63), generate_text(rng, 9)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, TEXTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *output_cols]}
    )


def assert_input_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def write_corpus(data_dir: Path, **rows_by_table: Iterable) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)

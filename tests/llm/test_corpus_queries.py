"""Tests for the built-in corpus queries: SQL parity, empty inputs, and JVM-only execution where guaranteed."""

import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from plyflow.llm import frames, queries
from tests.llm.corpora import write_corpus
from tests.support import assert_same_table

QUERIES = [
    queries.toxicity_scores,
    queries.approximate_neighbours,
    queries.near_duplicate_groups,
    queries.substring_dedup,
    queries.url_verdicts,
    queries.suffix_array_dedup,
    queries.source_mix,
    queries.exact_neighbours,
    queries.piece_round_trip,
    queries.warc_round_trip,
]


@pytest.mark.parametrize("query", list(filter(queries.equivalent_sql, QUERIES)))
def test_matches_sql(spark, data_root, query):
    with duckdb.connect() as connection:
        for name in queries.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_root}/sf0.01/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(queries.equivalent_sql(query)).to_arrow_table()
    assert_same_table(query(spark, f"{data_root}/sf0.01"), expected)


def test_empty_tables_return_no_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, data_dir).collect(), QUERIES)
        ) == [[]] * len(QUERIES)


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.source_mix])
def test_plans_have_no_python_operators(spark, data_root, monkeypatch, query):
    steps = []
    materialize = frames.materialize_and_measure
    monkeypatch.setattr(
        frames,
        "materialize_and_measure",
        lambda df, **kwargs: steps.append(df) or materialize(df, **kwargs),
    )
    steps.append(query(spark, f"{data_root}/sf0.001"))
    plans = "".join(
        step._jdf.queryExecution().executedPlan().toString() for step in steps
    )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans)


def test_single_row_is_replicated_across_partitions(spark):
    copies = (
        frames.replicate_rows(spark.range(1), lit(50_000), "copy")
        .select("copy", spark_partition_id())
        .collect()
    )
    assert sorted(copy_index for copy_index, _ in copies) == list(range(50_000))
    assert len({partition_id for _, partition_id in copies}) > 3

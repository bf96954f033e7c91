import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col

from plyflow.llm.mixing import mix_sources, poisson_quantile, source_rates
from tests.llm.corpora import assert_input_columns_preserved, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, settings

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def uneven(spark):
    sources = ["web"] * 16 + ["books", "books", None, "spam"]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "x" * 10, sources[doc_id % 20]) for doc_id in range(10_000)],
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in count()
        )
        return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.5, 0.9, 0.999999)
        for mean in (1e-3, 0.7, 4.0, 2500.0)
    ]
    df = make_df(spark, "p double, mean double", [*cases, (0.9, 0.0), (0.9, None)])
    actual = {
        (p, mean): n
        for p, mean, n in df.select(
            "*", poisson_quantile(col("p"), col("mean"))
        ).collect()
    }
    assert actual == {case: reference_quantile(*case) for case in cases} | {
        (0.9, 0.0): 0,
        (0.9, None): 0,
    }


def test_source_proportions_match_target_weights(uneven):
    rates = source_rates(uneven, {"web": 1, "books": 2, None: 1, "absent": 9}, epochs=2)
    assert collect_sorted_rows(rates, "source", "rate") == [
        (None, 10.0),
        ("books", 10.0),
        ("spam", 0.0),
        ("web", 0.625),
    ]
    sample_counts = Counter(row.source for row in mix_sources(uneven, rates).collect())
    assert sample_counts == pytest.approx(
        {"web": 5000, "books": 10_000, None: 5000}, rel=0.05
    )


def test_temperature_upweights_small_sources(uneven):
    weights = dict(
        source_rates(uneven, temperature=2).select("source", "weight").collect()
    )
    assert weights["web"] == pytest.approx(4 * weights["spam"]) and sum(
        weights.values()
    ) == pytest.approx(1)


def test_order_is_global_and_independent_of_partitioning(spark, uneven):
    rates = source_rates(uneven)
    mixed = mix_sources(uneven, rates).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert mix_sources(uneven.repartition(5), rates).collect() == mixed
    assert mixed == sorted(mixed, key=lambda row: row.shuffle_key)
    assert (
        sum(row.doc_id == next_row.doc_id for row, next_row in zip(mixed, mixed[1:]))
        < 10
    )
    assert {row.doc_id for row in mix_sources(uneven, rates, seed=1).collect()} != {
        row.doc_id for row in mixed
    }


def test_replicates_edge_case_rows(spark):
    rows = [
        (None, "a", "s"),
        (1, None, "s"),
        (2, "", "s"),
        (3, "z" * 500_000, "s"),
        (4, "b", "s"),
        (4, "b", "s"),
    ]
    df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, (5, None, "mute")]),
        "rate",
        "copy",
        "shuffle_key",
    )
    mixed = mix_sources(df, source_rates(df, epochs=20)).collect()
    copies = {row.doc_id: row.copies for row in mixed}
    assert set(copies) == {None, 1, 2, 3, 4}
    assert Counter(row.doc_id for row in mixed) == copies | {4: 2 * copies[4]}
    assert_input_columns_preserved(mixed)

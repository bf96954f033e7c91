"""Mix sources to target weights by Poisson resampling, using only built-in Spark expressions.

A source's *rate* is the expected number of copies of each document needed for the source to reach its target weight.
Each document's copy count is sampled from a Poisson distribution with that mean. Sampling is hash-based, so the
output and its order are deterministic across task retries and changes in partitioning.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from plyflow.llm.frames import (
    enrich_from_lookup,
    shuffle_partitions,
    materialize,
    materialize_with_metrics,
)
from plyflow.operators.rows import literal_table


def source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size`` in characters, normalized target ``weight`` and sampling ``rate``.

    ``weights`` need not sum to one, and omitted sources get zero weight. By default, a source's weight is its size
    to the power ``1 / temperature``, which upsamples small sources. The expected character count of the mix is
    ``epochs`` times that of the input. Null is treated as a regular source. Sources with no text get zero weight.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(not weight >= 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights can't be negative"
        )
    size = col("size")
    sources = documents.groupBy("source").agg(
        coalesce(F.sum(length("text")), lit(0)).alias("size")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow(size, 1 / temperature))
    else:
        weights_df = literal_table(
            documents.sparkSession,
            list(weights.items()),
            "source: string, weight: double",
        )
        sources = enrich_from_lookup(
            sources,
            weights_df,
            {"source": col("source")},
            lambda match: {"weight": match["weight"]},
        )
    sources = sources.withColumn(
        "weight", coalesce(when(size > 0, col("weight")), lit(0.0))
    )
    # Sum as decimals for a deterministic total; floating-point sums depend on row order.
    sources, totals = materialize_with_metrics(
        sources, size=F.sum(size), weight=F.sum(col("weight").cast("decimal(38,18)"))
    )
    normalized_weight = col("weight") / float(totals["weight"] or 1)
    rate = (
        normalized_weight
        * float(epochs * (totals["size"] or 0))
        / greatest(size, lit(1))
    )
    return sources.select(
        "source", size, normalized_weight.alias("weight"), rate.alias("rate")
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document Poisson(``rate``) times, using the rate of its ``source``, and shuffle all copies.

    Adds ``rate``, ``copies``, ``copy`` (1-based) and ``shuffle_key``, replacing input columns of the same names. The
    result is globally sorted by ``shuffle_key``. Sources without a rate are dropped. Sampling depends on ``seed``,
    ``doc_id`` and ``text`` (the last two may be null or empty), so duplicate rows get the same number of copies.
    Texts are never truncated, and empty input produces empty output.
    """
    enriched_df = enrich_from_lookup(
        documents,
        materialize(rates.select("source", "rate")),
        {"source": col("source")},
        lambda match: {"rate": match["rate"]},
    )
    # Store the document hash in shuffle_key until after the explode, so that each text is hashed only once.
    replicated_df = (
        enriched_df.withColumn("shuffle_key", xxhash64(lit(seed), "doc_id", "text"))
        .withColumn(
            "copies",
            poisson_quantile(_hash_to_uniform(col("shuffle_key")), col("rate")),
        )
        .withColumn(
            "copy", explode(when(col("copies") > 0, sequence(lit(1), "copies")))
        )
        .withColumn("shuffle_key", _hash_to_uniform(xxhash64("shuffle_key", "copy")))
    )
    # The keys are uniform, so equal-width ranges balance the partitions without the sampling pass of a global sort.
    num_partitions = shuffle_partitions(documents.sparkSession)
    partitioned_df = replicated_df.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("shuffle_key", "doc_id", "copy")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``, or 0 if the mean is not positive.

    Terms are computed in log space because the first ones underflow for means above 700. The tail probability beyond
    the searched range is below double-precision epsilon.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["reached"] + exp(acc["log_term"])
        quantile = when(cdf <= probability, count).otherwise(acc["n"])
        return _poisson_state(acc["log_term"] + log(mean / count), cdf, quantile)

    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 12).cast("int"))
    quantile = aggregate(
        counts, _poisson_state(-mean.cast("double"), lit(0.0), lit(0)), add_term
    )["n"]
    return when(mean > 0, quantile).otherwise(0)


def _poisson_state(log_term: Column, cdf: Column, count: Column) -> Column:
    return struct(log_term.alias("log_term"), cdf.alias("reached"), count.alias("n"))


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_col, 12) / float(1 << 52)

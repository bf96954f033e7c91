"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from plyflow.llm.convolution import ROWS_PER_WORD, ConvolutionalClassifier, hash_words
from plyflow.llm.frames import (
    enrich_from_lookup,
    document_key,
    alias_columns,
    materialize,
    text_bytes,
)
from plyflow.llm.workers import map_rows, prepare_workers, batch_by_size

DEFAULT_THRESHOLD = 0.5


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join documents to the 0/1 ``labels`` (``doc_id``, ``toxic``), adding ``label``. Conflicts resolve to 1."""
    labels_df = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    labels_df = materialize(
        labels_df.groupBy("doc_id").agg(F.max(col("toxic").cast("int")).alias("label"))
    )
    return documents.drop("label").join(labels_df, "doc_id")


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> ConvolutionalClassifier:
    """Train a classifier on a sample of untruncated labelled texts, capped at ``max_rows`` and ``max_bytes`` in total.

    Each class gets half of both limits, and texts larger than 1/64 of ``max_bytes`` are excluded. Texts are sampled by
    content hash, so duplicates count once and the model is independent of partitioning. If either class is missing,
    the model predicts a constant score, which is below 0.5 unless all examples are toxic.
    """
    texts_df = documents.select(
        *alias_columns(document_key()), text_bytes().alias("text")
    )
    sizes_df = texts_df.select(
        "doc_id", "variant", length("text").alias("size")
    ).filter(col("size") <= max_bytes // 64)
    grouped = with_labels(sizes_df, labels).groupBy("variant", "size", "label")
    distinct_df = materialize(grouped.agg(F.min("doc_id").alias("doc_id")))
    sort_keys = [xxhash64("variant", lit(seed)), "size"]
    clean_df, toxic_df = (
        distinct_df.filter(col("label") == label)
        .orderBy(*sort_keys)
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    sample_keys_df = clean_df.union(toxic_df).withColumn(
        "total", F.sum("size").over(Window.partitionBy("label").orderBy(*sort_keys))
    )
    sample_keys_df = sample_keys_df.filter(col("total") <= max_bytes // 2).select(
        "doc_id", "variant", "label"
    )
    sample_df = (
        texts_df.join(broadcast(sample_keys_df), ["doc_id", "variant"])
        .select("variant", "label", "text")
        .distinct()
    )
    examples = sorted(
        map_rows(
            sample_df, _hash_examples, "variant long, label int, rows binary"
        ).toLocalIterator(True)
    )
    features = [
        np.frombuffer(example.rows, np.uint32).reshape(-1, ROWS_PER_WORD)
        for example in examples
    ]
    return ConvolutionalClassifier(seed=seed).fit(
        features, np.array([example.label for example in examples])
    )


def score_documents(
    documents: DataFrame, classifier: ConvolutionalClassifier
) -> DataFrame:
    """Add or overwrite ``score``, a toxicity score from 0 to 1 that depends only on the document's full text.

    Null text is treated as empty, and duplicate rows get the same score.
    """
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(classifier)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = batch_by_size(texts.to_pylist())
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        broadcast_model.value.score(hash_words(batch))
                        for batch in batches
                    ),
                ]
            )
        )

    return documents.withColumn("score", score(text_bytes()))


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, num_bins: int = 100, penalty: float = 10.0
) -> DataFrame:
    """Return the ``threshold`` for each ``lang`` that minimizes misclassifications over all its labelled documents.

    Thresholds are multiples of ``1 / num_bins``. Distance from 0.5 costs ``penalty`` errors per unit, so languages
    with few labels stay close to it. Ties go to the lowest threshold. A null ``lang`` is treated as its own language.
    """
    is_toxic = col("label") == 1
    step = col("step")
    counts_df = (
        with_labels(scores.select("doc_id", "lang", "score"), labels)
        .groupBy("lang", floor(col("score") * num_bins).alias("bin"))
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
    )
    errors_df = (
        counts_df.withColumn("step", explode(sequence(lit(1), lit(num_bins - 1))))
        .groupBy("lang", (step / num_bins).alias("threshold"))
        .agg(
            F.sum(when(col("bin") >= step, col("clean")).otherwise(col("toxic"))).alias(
                "errors"
            )
        )
    )
    cost = col("errors") + penalty * F.abs(col("threshold") - DEFAULT_THRESHOLD)
    return errors_df.groupBy("lang").agg(
        F.min(struct(cost, "threshold"))["threshold"].alias("threshold")
    )


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    classifier: ConvolutionalClassifier | None = None,
) -> DataFrame:
    """Add each document's ``score``, its language's ``threshold`` and a ``rejected`` flag (``score >= threshold``).

    ``labels`` is used to calibrate the thresholds and to train a classifier if none is provided. Languages without
    labels use a threshold of 0.5. Returns one row per input row, even if its id, text or language is null, and
    overwrites existing columns with the three output names. Texts are never truncated. Empty input produces empty
    output.
    """
    classifier = classifier or train_classifier(documents, labels)
    scores_df = materialize(
        score_documents(documents, classifier).select(
            *alias_columns(document_key()), "lang", "score"
        )
    )
    thresholds_df = materialize(calibrate_thresholds(scores_df, labels))
    doc_scores_df = scores_df.groupBy("doc_id", "variant").agg(
        F.max("score").alias("score")
    )
    scored_df = enrich_from_lookup(
        documents,
        doc_scores_df,
        document_key(),
        lambda lookup: {"score": lookup["score"]},
    )
    enriched_df = enrich_from_lookup(
        scored_df,
        thresholds_df,
        {"lang": col("lang")},
        lambda lookup: {
            "threshold": coalesce(lookup["threshold"], lit(DEFAULT_THRESHOLD))
        },
    )
    return enriched_df.withColumn("rejected", col("score") >= col("threshold"))


def _hash_examples(examples: Iterator[tuple]) -> Iterator[tuple]:
    for batch in batch_by_size(examples, lambda example: len(example[2])):
        for (variant, label, _), features in zip(
            batch, hash_words([text for _, _, text in batch])
        ):
            yield variant, label, features.tobytes()

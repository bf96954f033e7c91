import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lpad

from plyflow.llm import queries
from plyflow.llm.convolution import ConvolutionalClassifier, hash_words
from plyflow.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    train_classifier,
)
from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"
# Made-up insults for the tests.
TOXIC_WORDS = ["grobnik", "snarfle", "zlotch"]


def make_labeled_examples(count: int) -> list[tuple[str, int]]:
    rng = random.Random(0)
    insults = [rng.choice(TOXIC_WORDS) if i % 4 == 0 else "" for i in range(count)]
    return [
        (
            f"{generate_text(rng, 15)} {insult} {generate_text(rng, 15)}",
            int(bool(insult)),
        )
        for insult in insults
    ]


def test_meets_recall_and_false_positive_targets_on_held_out_data(spark, data_root):
    labels_df = queries.read_corpus_table(spark, f"{data_root}/sf0.1", "labels")
    held_out_df = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01


def test_edge_case_scores_depend_only_on_full_text(spark):
    examples = make_labeled_examples(200)
    long_text = generate_text(random.Random(1), 100_000)
    edge_case_rows = [
        (-1, None, None),
        (-2, "", "en"),
        (-3, long_text, "en"),
        (-4, f"{long_text} «Zlotch»!", "xx"),
        (None, "grobnik", "en"),
    ]
    edge_case_rows += [(-5, "grobnik", "de")] * 2
    docs_df = make_df(
        spark,
        DOCUMENTS,
        [
            *((doc_id, text, "en") for doc_id, (text, _) in enumerate(examples)),
            *edge_case_rows,
        ],
    )
    label_rows = [
        *((doc_id, label) for doc_id, (_, label) in enumerate(examples)),
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    result_rows = classify_toxicity(
        with_conflicting_columns(docs_df, "score", "rejected"),
        make_df(spark, LABELS, label_rows),
    ).collect()
    rows_by_id = {row.doc_id: row for row in result_rows}
    assert len(result_rows) == len(examples) + len(edge_case_rows)
    assert [rows_by_id[doc_id].rejected for doc_id in (-1, -2, -3, -4, -5, None)] == [
        False
    ] * 3 + [True] * 3
    assert rows_by_id[-1].score == rows_by_id[-2].score and rows_by_id[
        None
    ].score == pytest.approx(rows_by_id[-5].score)
    assert rows_by_id[-4].threshold == 0.5
    assert_input_columns_preserved(result_rows)


def test_nothing_is_rejected_without_labels(spark):
    result_df = classify_toxicity(
        make_df(spark, DOCUMENTS, [(1, "grobnik", "en")]), make_df(spark, LABELS, [])
    )
    assert collect_sorted_rows(result_df, "rejected") == [(False,)]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        ConvolutionalClassifier,
        "fit",
        lambda _, texts, labels: [text.tobytes() for text in texts],
    )
    docs_df = create_documents_df(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(make_labeled_examples(200))],
    )
    labels_df = make_df(
        spark,
        LABELS,
        [
            (doc_id, label)
            for doc_id, (_, label) in enumerate(make_labeled_examples(200))
        ],
    )
    sample = train_classifier(docs_df, labels_df, max_rows=20)
    assert len(sample) == 20 and sample == train_classifier(
        docs_df.repartition(3), labels_df, max_rows=20
    )
    fixed_length_df = docs_df.withColumn(
        "text", lpad(col("doc_id").cast("string"), 100, "x")
    )
    assert len(train_classifier(fixed_length_df, labels_df, max_bytes=8000)) == 80


def test_wide_filters_learn_word_order():
    rng = random.Random(2)
    labels = np.arange(600) % 2
    phrases = ["fish big", "big fish", "big red fish", "big fish"] * 150
    texts = hash_words(
        [
            f"{generate_text(rng, 4)} {phrase} {generate_text(rng, 4)}".encode()
            for phrase in phrases
        ]
    )
    classifier = ConvolutionalClassifier().fit(texts[:500], labels[:500])
    assert ((classifier.score(texts[500:]) >= 0.5) == labels[500:]).mean() >= 0.95


def test_batch_scores_match_individual_scores():
    texts = hash_words([text.encode() for text, _ in make_labeled_examples(60)] + [b""])
    classifier = ConvolutionalClassifier().fit(
        texts[:60], [label for _, label in make_labeled_examples(60)], steps=50
    )
    assert classifier.score(texts) == pytest.approx(
        [classifier.score([text])[0] for text in texts], abs=1e-6
    )


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"en": (0.105, 0.905), "de": (0.105, 0.305), None: (0.705, 0.905)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
        for _ in range(20)
    ]
    rows.append(("fr", 0.105, 1))
    scored_df = make_df(
        spark,
        "doc_id long, lang string, score double, toxic int",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    assert dict(calibrate_thresholds(scored_df, scored_df).collect()) == {
        "en": 0.5,
        "de": 0.3,
        None: 0.71,
        "fr": 0.5,
    }

import random

import pytest

import corpus_pipeline
from plyflow.llm.frames import materialize
from plyflow.llm.queries import default_tokenizer, read_corpus_table
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

# A made-up insult for the tests.
TOXIC_WORD = "grobnik"
TOXIC, ORIGINAL, COPY, NEAR_COPY, QUOTER, EXCERPT, TWICE, NULL, EMPTY, LONG = range(
    1000, 1010
)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    """Return the pipeline input and each stage's output, adding conflicting columns before every stage."""
    rng = random.Random(3)
    original_text = generate_text(rng, 400)
    duplicated_text = generate_text(rng, 60)
    quote = " ".join(original_text.split()[100:160])
    excerpt = " ".join(original_text.split()[300:360])
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 20)} {TOXIC_WORD * (doc_id % 4 == 0)} {generate_text(rng, 20)}",
        )
        for doc_id in range(120)
    ]
    rows += [
        (TOXIC, f"{generate_text(rng, 300)} {TOXIC_WORD}"),
        (ORIGINAL, original_text),
        (COPY, original_text),
    ]
    rows += [
        (NEAR_COPY, apply_random_edits(rng, original_text, 2)),
        (QUOTER, f"before {quote} after"),
        (EXCERPT, excerpt),
    ]
    rows += [
        (TWICE, duplicated_text),
        (TWICE, duplicated_text),
        (NULL, None),
        (EMPTY, ""),
        (LONG, generate_text(rng, 40_000)),
        (None, "no id"),
    ]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, text and "en", text and rng.choice("aab"), None)
            for doc_id, text in rows
        ],
        labels=[(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(120)],
    )
    results = {"input": (docs_df := read_corpus_table(spark, data_dir, "documents"))}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        results[name] = docs_df = materialize(
            stage(
                spark,
                with_conflicting_columns(docs_df, "kept", "rejected", "ids"),
                data_dir,
            )
        )
    return results


def get_dropped_doc_ids(input_df, output_df) -> set:
    return {doc_id for doc_id, in collect_sorted_rows(input_df, "doc_id")} - {
        doc_id for doc_id, in collect_sorted_rows(output_df, "doc_id")
    }


def test_intermediate_stages_preserve_input_schema(stages):
    assert {tuple(df.dtypes) for df in list(stages.values())[:-1]} == {
        tuple(stages["input"].dtypes)
    }


def test_toxicity_stage_drops_only_toxic_documents(stages):
    assert get_dropped_doc_ids(stages["input"], stages["toxicity"]) == {
        *range(0, 120, 4),
        TOXIC,
    }


def test_near_duplicates_stage_keeps_one_document_per_group(stages):
    assert get_dropped_doc_ids(stages["toxicity"], stages["near_duplicates"]) == {
        COPY,
        NEAR_COPY,
    }
    assert stages["near_duplicates"].filter(f"doc_id = {TWICE}").count() == 1


def test_substring_dedup_stage_removes_later_occurrences(stages):
    assert get_dropped_doc_ids(
        stages["near_duplicates"], stages["substring_dedup"]
    ) == {EXCERPT}
    changed_df = stages["substring_dedup"].exceptAll(stages["near_duplicates"])
    assert collect_sorted_rows(changed_df, "doc_id", "text", "n_chars") == [
        (QUOTER, "before after", 12)
    ]


def test_source_mix_resamples_documents_and_all_rows_are_tokenized(spark, stages):
    mixed_rows = collect_sorted_rows(stages["source_mix"], "doc_id", "text")
    assert len(mixed_rows) > len(set(mixed_rows)) and set(mixed_rows) < set(
        collect_sorted_rows(stages["substring_dedup"], "doc_id", "text")
    )
    decoded_rows = collect_sorted_rows(
        default_tokenizer(spark).decode(stages["tokenize"]), "doc_id", "decoded"
    )
    assert decoded_rows == [(doc_id, text or "") for doc_id, text in mixed_rows]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

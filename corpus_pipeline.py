"""Build a shuffled, tokenized training mix from raw documents.

    python corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` holds ``documents.parquet`` and ``labels.parquet``. Each stage consumes the previous stage's output,
and its result is written as Parquet before the next begins. Stages process full texts of any length, ignore
columns outside the ``documents`` schema, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size, struct, when

from plyflow.llm.mixing import mix_sources, source_rates
from plyflow.llm.near_duplicates import group_near_duplicates
from plyflow.llm.queries import default_tokenizer, read_corpus_table
from plyflow.llm.substrings import remove_repeated_passages
from plyflow.llm.toxicity import classify_toxicity
from plyflow.scratch import create_scratch_folder, scratch_scope
from plyflow.session import build_session
from plyflow.sources.files import write_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below their language's toxicity threshold. Null text is treated as empty."""
    classified = classify_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return classified.filter(~col("rejected")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Rows with no words or a null id are not grouped.

    Among rows with the same id and text, keep the one whose remaining columns sort first.
    """
    deduplicated = group_near_duplicates(docs).filter("kept").select(COLUMNS)
    # Dropping duplicate rows reshuffles all the text, so skip it in the common case where ids are unique.
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduplicated
    first_metadata = F.min(struct(*COLUMNS[2:])).alias("first")
    return (
        deduplicated.groupBy("doc_id", "text")
        .agg(first_metadata)
        .select("doc_id", "text", "first.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document, and drop documents that lose all their words.

    Documents with nothing removed, including null and empty ones, pass through unchanged.
    """
    has_removals = col("n_removed") > 0
    updated_columns = {
        "text": when(has_removals, col("kept_text")).otherwise(col("text")),
        "n_chars": when(has_removals, length("kept_text")).otherwise(col("n_chars")),
    }
    cleaned = remove_repeated_passages(docs).filter(
        ~has_removals | (col("n_removed") < col("n_words"))
    )
    return cleaned.withColumns(updated_columns).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its character count."""
    return mix_sources(docs, source_rates(docs)).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids. Null or empty text yields only the end-of-sequence id."""
    encoded = default_tokenizer(spark).encode(docs)
    return encoded.select(
        "doc_id", "lang", "source", "ids", size("ids").cast("long").alias("n_tokens")
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Outputs stay in the shared scratch folder; temporary tables are removed."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark)
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to a shuffled, tokenized training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )

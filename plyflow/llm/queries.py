"""Predefined queries that take ``(spark, data_dir)`` and each apply one corpus operator to a whole table."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from plyflow.llm import approximation_files, graph_search, mixing, url_rules, warc
from plyflow.llm.minhash import MinHash
from plyflow.llm.near_duplicates import group_near_duplicates
from plyflow.llm.pieces import Tokenizer
from plyflow.llm.substrings import remove_repeated_passages
from plyflow.llm.suffix_arrays import remove_repeated_bytes
from plyflow.llm.toxicity import classify_toxicity
from plyflow.scratch import create_scratch_folder

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
URL_RULES = [
    (url_rules.ALLOW, "com/"),
    (url_rules.BLOCK, "example.com/en/"),
    (url_rules.ALLOW, "www.example.com/en/"),
    (url_rules.BLOCK, "net/es/"),
    (url_rules.BLOCK, "net/fr/"),
]
PIECE_MODEL = "piece_bpe_32k.model"
NEIGHBOURS = 20
QUERY_FILTER = "vec_id % 20 = 0"


def equivalent_sql(query: Callable) -> str | None:
    """Return the DuckDB SQL that a query is tested against, or ``None`` if it can't be expressed in SQL."""
    path = Path(__file__).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(spark: SparkSession, model_dir: str | None = None) -> Tokenizer:
    """Load the 32,000-piece tokenizer from ``model_dir``, defaulting to the local directory set in ``TOKENIZER_DIR``."""
    return Tokenizer(
        spark,
        f"{model_dir or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{PIECE_MODEL}",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document for toxicity. The labels of a fifth of the ids are held out for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    classified = classify_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return classified.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth vector, using a graph index."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = graph_search.build_graph_index(embeddings)
    return graph_search.search_graph_index(
        index, embeddings.filter(QUERY_FILTER), NEIGHBOURS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs with a word-bigram Jaccard similarity of at least 0.8."""
    grouped = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences seen in earlier documents, returning word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(
            "kept_text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and the rule that allows or blocks it. Pages that match no rule are allowed."""
    classified = url_rules.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        url_rules.create_rule_table(spark, URL_RULES),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of the remaining bytes."""
    cleaned = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256(col("kept"), "kept")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mixing.mix_sources(documents, mixing.source_rates(documents))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours by inner product for every twentieth vector, after quantizing to steps of 1/64."""
    vectors = approximation_files.quantize(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    index = approximation_files.build_approximation_file(vectors)
    return approximation_files.search_approximation_file(
        index, vectors.filter(QUERY_FILTER), NEIGHBOURS
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    tokenizer = default_tokenizer(spark)
    decoded = tokenizer.decode(
        tokenizer.encode(read_corpus_table(spark, data_dir, "documents"))
    )
    ids = concat_ws(" ", col("ids").cast("array<string>"))
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return decoded.select(
        "doc_id", n_tokens, _sha256(ids, "ids"), _sha256(col("decoded"), "decoded")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the archives back and list their pages."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.list_pages(warc.read_warc(spark, archive_dir))


def _sha256(content: Column, name: str) -> Column:
    return sha2(content, 256).alias(f"{name}_sha256")

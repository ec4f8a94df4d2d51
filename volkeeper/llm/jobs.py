"""Jobs that run each operator on a corpus directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from volkeeper.llm.corpus import (
    read_benchmark,
    read_conversations,
    read_documents,
    read_labels,
)
from volkeeper.llm.decontamination import summarize_contamination
from volkeeper.llm.divergence import compute_source_divergences
from volkeeper.llm.exact_dedup import find_exact_duplicates
from volkeeper.llm.jaccard import find_jaccard_components
from volkeeper.llm.language import fit_language_model, identify_languages
from volkeeper.llm.licenses import scan_licenses
from volkeeper.llm.line_templates import drop_recurring_lines
from volkeeper.llm.mixing import MixRecipe, build_mix_plan
from volkeeper.llm.prefix_trie import (
    get_node_turns,
    build_prefix_trie,
    with_end_digests,
)
from volkeeper.llm.quality import evaluate_calibration, fit_quality_model, score_quality
from volkeeper.llm.token_counts import count_by_section
from volkeeper.llm.token_files import read_token_files, write_token_files
from volkeeper.session import new_scratch_path

END_ID = 2
DEFAULT_RECIPE = MixRecipe(weights=(5, 2, 1), budget=1.0, max_copies=3)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    return find_jaccard_components(
        read_documents(spark, data_dir), width=3, percent=90, count_links=False
    )


def token_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the corpus as token files and return a per-document summary of their contents."""
    return round_trip_token_files(read_documents(spark, data_dir), out_dir)


def round_trip_token_files(
    documents: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    spark = documents.sparkSession
    out_dir = out_dir or new_scratch_path(spark, "tokens")
    write_token_files(documents, out_dir, end_id=END_ID)
    return read_token_files(spark, out_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and where it names common ones, even if suppressed."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.selectExpr(
        "*", "filter(detections, d -> d.kind = 'base') AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(read_documents(spark, data_dir))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps with the benchmark's word 10-grams."""
    return summarize_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, with source weights cycling through 5, 2 and 1."""
    return build_mix_plan(read_documents(spark, data_dir), DEFAULT_RECIPE)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and run it on all of them.

    Rows with a null id are excluded from both the training set and the holdout set.
    """
    documents = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    return identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    ).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates is kept."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence, for truncating documents to a budget at sentence boundaries."""
    return count_by_section(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_tokens",
        "n_crossing",
        "bigint(size(sections)) AS n_sentences",
        "sections.end AS sentence_ends",
        "CAST(sections.n_tokens AS array<bigint>) AS sentence_tokens",
    )


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank same-language sources by divergence and list its distinctive terms."""
    return compute_source_divergences(read_documents(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and report whether each document is kept."""
    documents = read_documents(spark, data_dir)
    return score_quality(
        documents, fit_quality_model(documents, read_labels(spark, data_dir))
    )


def quality_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 75% of the labels and evaluate its calibration on the rest."""
    documents = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 0
    model = fit_quality_model(documents, labels.filter(~held_out))
    return evaluate_calibration(documents, labels.filter(held_out), model)


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct conversation prefixes and the savings from storing each only once."""
    return with_end_digests(build_prefix_trie(read_conversations(spark, data_dir)))


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns as a trie, in which each shared prefix is stored once."""
    turns = read_conversations(spark, data_dir)
    return get_node_turns(build_prefix_trie(turns), turns)

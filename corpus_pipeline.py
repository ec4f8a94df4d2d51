"""Convert raw documents to token files: ``python corpus_pipeline.py CORPUS_DIR OUT_DIR``.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory. All but
the last preserve the input columns unchanged. Every stage accepts empty tables, nulls in any
column and duplicate rows; see the underlying operator for how they are handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from volkeeper.llm.corpus import read_benchmark, read_documents
from volkeeper.llm.decontamination import drop_contaminated
from volkeeper.llm.jaccard import drop_near_duplicates
from volkeeper.llm.jobs import DEFAULT_RECIPE, round_trip_token_files
from volkeeper.llm.language import drop_unidentified, fit_language_model
from volkeeper.llm.mixing import mix_documents
from volkeeper.llm.runtime import Workspace
from volkeeper.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the language labels; drop texts with no identified language or no letters."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times to match the target source weights."""
    return mix_documents(docs, DEFAULT_RECIPE)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each row's id, start offset, length and checksum."""
    return round_trip_token_files(docs, out_dir)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages.

    Token files are written to ``out_dir``, or by default to a new directory under
    ``spark.checkpoint.dir``.
    """
    *transform_stages, output_stage = (stage for _, stage in STAGES)
    docs = read_documents(spark, sf_dir)
    with Workspace(spark, "pipeline") as workspace:
        for stage in transform_stages:
            docs = workspace.step(stage(spark, docs, sf_dir))
        return workspace.result(output_stage(spark, docs, sf_dir, out_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token files for training."
    )
    parser.add_argument(
        "corpus_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the token files")
    args = parser.parse_args()
    result_df = run(build_session(), args.corpus_dir, args.out_dir)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

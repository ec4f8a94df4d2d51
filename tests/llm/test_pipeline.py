"""End-to-end pipeline tests and checks for behavior shared by all operators."""

from collections import Counter
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    read_table_rows,
)
from tests.support import to_multiset, plan_of
from volkeeper.llm import jobs, runtime
from volkeeper.llm.__main__ import main
from volkeeper.llm.revisits import resolve_revisits
from volkeeper.llm.runtime import Workspace
from volkeeper.llm.token_files import read_token_files


@pytest.fixture(scope="module")
def nothing(tmp_path_factory):
    """Write an empty corpus and return its directory path."""
    corpus_dir = tmp_path_factory.mktemp("nothing")
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), corpus_dir / "documents.parquet")
    pq.write_table(BENCHMARK_SCHEMA.empty_table(), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, sample, tmp_path):
    data_dir = sample(0.001)
    rows = read_table_rows(data_dir)
    benchmark_text = read_table_rows(data_dir, "benchmark")[0]["text"]
    sorted_by_vocab_size = sorted(
        {tuple(row["text"].split()) for row in rows}, key=lambda w: (len(set(w)), w)
    )
    first_text, second_text = (
        " ".join(words[::-1]) for words in sorted_by_vocab_size[-2:]
    )
    injected_rows = [
        make_document(1001, first_text),
        make_document(1002, first_text.upper()),
        make_document(1003, f"{first_text} with a few more words"),
        make_document(1004, f"{second_text} {benchmark_text}"),
        make_document(1005, "12 34 56 !!"),
    ]
    documents_df, ids_by_stage = (
        create_documents_df(
            spark, rows + injected_rows + make_edge_case_documents(long_words=30_000)
        ),
        {},
    )
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, documents_df, data_dir).write.parquet(str(tmp_path / name))
        input_df, documents_df = documents_df, spark.read.parquet(str(tmp_path / name))
        assert (
            documents_df.columns == input_df.columns
            and to_multiset(documents_df).keys() <= to_multiset(input_df).keys()
        )
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in to_multiset(documents_df, "doc_id").elements()
        )
    injected_ids = set(range(1001, 1006))
    assert ids_by_stage["language_id"].keys() >= {row["doc_id"] for row in rows}
    assert ids_by_stage["language_id"].keys() & injected_ids == {1001, 1002, 1003, 1004}
    assert ids_by_stage["near_duplicates"].keys() & injected_ids == {1001, 1004}
    assert ids_by_stage["decontamination"].keys() & injected_ids == {1001}
    assert (
        max(ids_by_stage["source_mix"].values()) > 1
        and ids_by_stage["decontamination"] - ids_by_stage["source_mix"]
    )
    assert to_multiset(
        final_stage(spark, documents_df, data_dir), "doc_id"
    ) == to_multiset(documents_df, "doc_id")


def test_pipeline_handles_empty_corpus(spark, nothing, out):
    result_df = corpus_pipeline.run(spark, nothing, out)
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.isEmpty() and read_token_files(spark, out).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        jobs.similar_documents,
        jobs.license_report,
        jobs.boilerplate_removal,
        jobs.contamination_report,
        jobs.source_mix,
        jobs.language_report,
        jobs.duplicate_report,
        jobs.sentence_token_counts,
    ],
)
def test_empty_corpus_returns_no_rows(spark, nothing, job):
    assert job(spark, nothing).collect() == []


def test_empty_archive_returns_no_rows(spark):
    records_df = spark.createDataFrame(pa.table({"record": pa.array([], pa.binary())}))
    assert resolve_revisits(records_df).collect() == []


@pytest.mark.parametrize("job", [jobs.boilerplate_removal, jobs.contamination_report])
def test_native_jobs_use_no_python_udfs_or_cross_joins(spark, sample, job):
    with mock.patch.object(runtime, "stored", wraps=runtime.stored) as stored_spy:
        result_df = job(spark, sample(0.001))
    plans = "".join(
        map(plan_of, [result_df, *(call.args[0] for call in stored_spy.call_args_list)])
    )
    assert not any(
        operator in plans for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_cli_runs_job(spark, sample, tmp_path):
    tokens_path = str(tmp_path / "tokens")
    result_path = str(tmp_path / "result")
    main(["token_export", sample(0.001), "--out", tokens_path, "--result", result_path])
    columns = "doc_id", "start", "n_tokens"
    assert to_multiset(pq.read_table(result_path), *columns) == to_multiset(
        read_token_files(spark, tokens_path), *columns
    )


def test_workspace_keeps_results_and_removes_intermediate_data_on_failure(spark):
    with pytest.raises(OSError, match="made up"), Workspace(spark, "test") as workspace:
        result_df = workspace.result(workspace.step(spark.range(3)))
        raise OSError("made up for this test")
    assert workspace.exists("results") and not workspace.exists("steps")
    assert result_df.count() == 3

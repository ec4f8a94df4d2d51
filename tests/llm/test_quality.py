"""Test quality counts against a brute-force reference, and classifier accuracy and calibration."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    read_table_rows,
)
from tests.support import to_multiset, index_by_key, plan_of, values
from volkeeper.llm.corpus import read_documents, read_labels
from volkeeper.llm.jobs import quality_report
from volkeeper.llm.quality import (
    COUNT_COLUMNS,
    QualityModel,
    Thresholds,
    evaluate_calibration,
    drop_low_quality,
    fit_quality_model,
    fit_platt_scaling,
    score_quality,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality bigint").selectExpr(
        "*", "1 text"
    )


def generate_synthetic_documents(doc_ids):
    """Generate prose documents for even IDs and synthetic spam for odd IDs."""
    return [
        make_document(
            n, ("!!! buy " if n % 2 else " ").join(generate_words(n, 40, 500))
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_labels_df(spark, [(n, 1 - n % 2) for n in range(200)])
    return fit_quality_model(
        create_documents_df(spark, generate_synthetic_documents(range(200))), labels_df
    )


def test_counts_match_brute_force(spark, model):
    rng = random.Random(1)
    ngram = generate_words("eight", 8)
    alphabet = [
        "a",
        "A",
        "b",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "#",
        "|",
        "é",
        "𝔘",
        "\x1f",
        "\xa0",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(60)]
    texts += [" ".join(ngram), " ".join(ngram), "x " * 9, "x\nx\nx \n\n\n \n \nx\r"]
    texts += [
        " ".join([*ngram, "x", *generate_words(1, n), *ngram, "x"]) for n in (41, 42)
    ]
    rows = [
        make_document(n, text) for n, text in enumerate(texts)
    ] + make_edge_case_documents()
    scored_df = score_quality(create_documents_df(spark, rows), model)
    expected = Counter(
        (row["doc_id"], *compute_expected_counts(row["text"] or "")) for row in rows
    )
    assert to_multiset(scored_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert scored_df.where(
        "(base_failed AND kept) OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_drops_unseen_spam_and_keeps_prose_with_all_columns(spark, model):
    documents_df = create_documents_df(
        spark, generate_synthetic_documents(range(1000, 1100)) * 2
    )
    filtered_df = drop_low_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert values(filtered_df, "doc_id") == sorted([*range(1000, 1100, 2)] * 2)
    assert plan_of(filtered_df).count("ArrowEvalPython") == 1


def test_scores_are_independent_of_partitioning_other_rows_and_model_reload(
    spark, model, out
):
    labels_df = create_labels_df(spark, [(n, 1 - n % 2) for n in range(200)] * 2)
    fit_quality_model(
        create_documents_df(
            spark, generate_synthetic_documents(range(200))[::-1] * 2, 5
        ),
        labels_df,
    ).save(spark, out)
    rows = generate_synthetic_documents(range(300, 330))
    isolated_df = score_quality(
        create_documents_df(spark, rows, 7), QualityModel.load(spark, out)
    )
    combined_df = score_quality(
        create_documents_df(spark, make_edge_case_documents() + rows, 1), model
    )
    assert to_multiset(isolated_df) == to_multiset(
        combined_df.where("doc_id BETWEEN 300 AND 330")
    )


def test_training_tolerates_edge_case_labels_and_texts(spark):
    rows = generate_synthetic_documents(range(100)) + make_edge_case_documents()
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, None),
        (4, 7),
        (777, 0),
        *((n, 1) for n in range(9001, 9011)),
    ]
    labels_df = create_labels_df(
        spark, [*((n, 1 - n % 2) for n in range(100)), *edge_case_labels]
    )
    scored_df = score_quality(
        create_documents_df(spark, generate_synthetic_documents([500, 501])),
        fit_quality_model(create_documents_df(spark, rows), labels_df),
    )
    assert index_by_key(scored_df, "doc_id", "kept") == {500: True, 501: False}


def test_untrained_model_falls_back_to_rules_and_keeps_scores_at_threshold(spark):
    documents_df = create_documents_df(
        spark, [*generate_synthetic_documents([1]), make_document(2, "too short")]
    )
    untrained_model = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    actual = index_by_key(
        score_quality(documents_df, untrained_model), "doc_id", "score", "kept", "grade"
    )
    assert actual == {1: (0.5, True, "middle"), 2: (0.5, False, "low")}
    assert drop_low_quality(
        documents_df, untrained_model, Thresholds(keep=0.5001)
    ).isEmpty()
    assert score_quality(create_documents_df(spark, []), untrained_model).isEmpty()


def test_training_respects_max_rows(spark):
    documents_df = create_documents_df(
        spark, [make_document(n, chr(0x4E00 + n)) for n in range(300)]
    )
    capped_model = fit_quality_model(
        documents_df,
        create_labels_df(spark, [(n, n % 2) for n in range(300)]),
        max_rows=20,
    )
    assert 10 <= np.count_nonzero(capped_model.weights) <= 20


def test_calibration_bands_match_brute_force(spark, model):
    documents_df = create_documents_df(
        spark,
        generate_synthetic_documents(range(1000, 1060))
        + make_edge_case_documents(long_words=5000),
    )
    true_labels = {n: int(n % 2 == 0 or n % 7 == 0) for n in range(1000, 1050)} | {
        9001: 1,
        9007: 1,
    }
    labels_df = create_labels_df(
        spark, [*true_labels.items(), (1003, 1), (None, 1), (1051, None), (5, 0)]
    )
    scores = to_multiset(
        score_quality(documents_df, model).where("NOT base_failed"), "doc_id", "score"
    )
    band_label_pairs = [
        (min(score // 0.25, 3) / 4, true_labels[n])
        for n, score in scores.elements()
        if n in true_labels
    ]
    expected = {}
    for threshold in {band for band, _ in band_label_pairs}:
        band_labels = [label for band, label in band_label_pairs if band == threshold]
        kept_labels = [label for band, label in band_label_pairs if band >= threshold]
        recall = sum(kept_labels) / sum(label for _, label in band_label_pairs)
        expected[threshold] = (
            len(band_labels),
            sum(band_labels) / len(band_labels),
            sum(kept_labels) / len(kept_labels),
            recall,
        )
    bands_df = evaluate_calibration(documents_df, labels_df, model, bands=4)
    metric_columns = ("documents", "good_share", "precision", "recall")
    assert (
        index_by_key(bands_df, "least_score", *metric_columns) == expected
        and len(expected) > 1
    )
    assert evaluate_calibration(
        create_documents_df(spark, []), create_labels_df(spark, []), model
    ).isEmpty()


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 6, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(0.4 * log_odds - 1)))
    assert fit_platt_scaling(log_odds, labels) == pytest.approx((0.4, -1), abs=0.06)


def test_held_out_scores_are_accurate_and_calibrated(spark, sample):
    documents_df = read_documents(spark, sample(0.1))
    labels_df = read_labels(spark, sample(0.1))
    scored_df = score_quality(
        documents_df, fit_quality_model(documents_df, labels_df.where("doc_id % 3 > 0"))
    )
    held_out = scored_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").toPandas()
    error_rate = (held_out.kept != held_out.quality).mean()
    assert error_rate < 0.5 * (1 - held_out.quality.mean())
    for _, band in held_out.groupby(held_out.score >= 0.5):
        assert band.score.mean() == pytest.approx(band.quality.mean(), abs=0.1)


def test_quality_report_has_counts_for_every_document(spark, sample):
    expected = Counter(
        (row["doc_id"], *compute_expected_counts(row["text"]))
        for row in read_table_rows(sample(0.001))
    )
    assert (
        to_multiset(
            quality_report(spark, sample(0.001)),
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
        )
        == expected
    )

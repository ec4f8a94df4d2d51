"""Tests that the language model matches kernel ridge regression and generalizes to new text."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    read_table_rows,
)
from tests.support import to_multiset
from volkeeper.llm import jobs, language
from volkeeper.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    extract_ngram_features,
)

# Syllables of three synthetic test languages.
SYLLABLES = {
    "ka": ["ka", "ki", "tu", "ra"],
    "lo": ["lö", "mer", "sch", "ra"],
    "ru": ["да", "ни", "ко"],
}


def generate_sentence(lang, seed, n_words=12):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


LABELLED_DOCUMENTS = [
    make_document(n, generate_sentence(lang, n, 1 + n), lang)
    for n, lang in enumerate([*SYLLABLES] * 7)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        make_document(50, "unlabelled", None),
        make_document(51, "123", "digits"),
        make_document(52, None, "nothing"),
    ]
    return fit_language_model(
        create_documents_df(spark, LABELLED_DOCUMENTS * 2 + ignored_rows), ridge=0.01
    )


def compute_reference_kernel(left_texts, right_texts):
    left_features, right_features = (
        [set(extract_ngram_features(t.encode(), 4)) for t in group]
        for group in (left_texts, right_texts)
    )
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_features]
            for a in left_features
        ]
    )


def test_features_contain_each_ngram_once_regardless_of_stride(monkeypatch):
    padded = " abab cd "
    ngrams = {
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    }
    features = extract_ngram_features(b"abab,cd", 3)
    assert len(features) == len(ngrams)
    monkeypatch.setattr(language, "_STRIDE_BYTES", 2)
    assert extract_ngram_features(b"abab,cd", 3).tolist() == features.tolist()


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    train_texts = [row["text"] for row in LABELLED_DOCUMENTS]
    test_texts = [generate_sentence(lang, 99) for lang in SYLLABLES]
    test_texts.append(f"{test_texts[0]} {test_texts[2]}")
    labels = np.array(
        [[row["lang"] == lang for lang in SYLLABLES] for row in LABELLED_DOCUMENTS],
        float,
    )
    regularized_kernel = compute_reference_kernel(
        train_texts, train_texts
    ) + 0.01 * len(train_texts) * np.eye(len(train_texts))
    scores = compute_reference_kernel(test_texts, train_texts) @ np.linalg.solve(
        regularized_kernel, labels
    )
    predicted_langs, predicted_scores = (
        field.to_pylist() for field in model.predict(pa.array(test_texts)).flatten()
    )
    assert predicted_langs == [list(SYLLABLES)[n] for n in scores.argmax(axis=1)]
    assert predicted_scores == pytest.approx(scores.max(axis=1).clip(0, 1), abs=1e-3)


def test_predicts_language_for_every_row_with_letters(spark, model):
    text_with_trailing_letters = "0 " * 600_000 + generate_sentence("ru", 0).upper()
    rows = [
        *make_edge_case_documents(),
        make_document(1, "12 + 3 ½"),
        make_document(2, text_with_trailing_letters),
    ]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row["doc_id"] for row in rows
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(doc_id, 0) for doc_id in (9001, 9002, 9003, None, 1)}
    assert all(
        row.lang_pred in (*SYLLABLES, "und") and 0 <= row.score <= 1
        for row in predictions
    )
    assert [row.lang_pred for row in predictions if row.doc_id == 2] == ["ru"]


def test_drops_texts_in_unknown_languages(spark, model):
    rows = [make_document(1, generate_sentence("lo", 5), "ru")] * 2
    rows += [
        make_document(2, "日本語の文章です" * 3),
        make_document(3, "42"),
        make_document(4, None),
    ]
    documents_df = create_documents_df(spark, rows)
    filtered_df = language.drop_unidentified(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert to_multiset(filtered_df, "doc_id", "lang") == {(1, "ru"): 2}


def test_model_without_labels_predicts_und_and_keeps_texts_with_letters(spark):
    documents_df = create_documents_df(
        spark, [make_document(1, "words", None), make_document(2, "42", None)]
    )
    model = fit_language_model(documents_df)
    assert to_multiset(
        identify_languages(documents_df, model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert to_multiset(language.drop_unidentified(documents_df, model), "doc_id") == {
        (1,): 1
    }


def test_model_save_load_round_trip(spark, model, out):
    model.save(spark, out)
    loaded = LanguageModel.load(spark, out)
    assert (loaded.languages, loaded.max_order) == (tuple(SYLLABLES), 4)
    assert np.array_equal(loaded.weights, model.weights)


def test_small_training_sample_retains_rare_language(spark):
    rows = [make_document(n, generate_sentence("ka", n), "ka") for n in range(2000)]
    rows += [make_document(n, generate_sentence("lo", n), "lo") for n in range(3)]
    model = fit_language_model(
        create_documents_df(spark, rows), max_rows=20, landmarks=4
    )
    predictions = model.predict(
        pa.array([generate_sentence("ka", -1), generate_sentence("lo", -1)])
    )
    assert predictions.field("lang_pred").to_pylist() == ["ka", "lo"]


def test_job_is_accurate_on_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows(sample(0.01))}
    predictions = jobs.language_report(spark, sample(0.01)).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )


def test_matches_dense_nystrom_solution_with_fewer_landmarks_than_texts(spark):
    def extract_ngrams(text):
        padded = f" {text} ".encode()
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    def compute_dense_kernel(left_texts, right_texts):
        left_ngrams = list(map(extract_ngrams, left_texts))
        right_ngrams = list(map(extract_ngrams, right_texts))
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
                for a in left_ngrams
            ]
        )

    documents_df = create_documents_df(spark, LABELLED_DOCUMENTS)
    train_texts = [row["text"] for row in LABELLED_DOCUMENTS]
    ranked_df = documents_df.selectExpr(
        "text", "rank() OVER (PARTITION BY lang ORDER BY xxhash64(text))"
    )
    landmarks = [text for text, rank in ranked_df.collect() if rank <= 2]
    labels = np.array(
        [[row["lang"] == lang for lang in SYLLABLES] for row in LABELLED_DOCUMENTS],
        float,
    )
    cross_kernel = compute_dense_kernel(train_texts, landmarks)
    test_texts = [generate_sentence(lang, 99, 2) for lang in SYLLABLES]
    solution = np.linalg.solve(
        cross_kernel.T @ cross_kernel
        + 0.21 * compute_dense_kernel(landmarks, landmarks),
        cross_kernel.T @ labels,
    )
    predictions = fit_language_model(documents_df, landmarks=6, ridge=0.01).predict(
        pa.array(test_texts)
    )
    expected = (
        (compute_dense_kernel(test_texts, landmarks) @ solution).max(axis=1).clip(0, 1)
    )
    assert predictions.field("score").to_pylist() == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize(("most_landmarks", "max_rows"), [(1024, 16_000), (200, 280)])
def test_scales_to_hundreds_of_languages(
    spark, monkeypatch, out, most_landmarks, max_rows
):
    monkeypatch.setattr(language, "MAX_LANDMARKS", most_landmarks)
    rows = [
        make_document(
            n,
            " ".join(generate_words(n % 300, 8) + generate_words(-n, 1)),
            str(n % 300),
        )
        for n in range(600)
    ]
    documents_df = create_documents_df(spark, rows)
    fit_language_model(documents_df, max_rows=max_rows).save(spark, out)
    model = LanguageModel.load(spark, out)
    assert model.weights.nbytes + model.holders.nbytes < 11e6
    correct_df = identify_languages(documents_df, model).filter(
        "lang_pred = string(doc_id % 300)"
    )
    assert correct_df.count() >= 0.9 * 2 * len(model.languages) >= 0.9 * 560
    assert language.drop_unidentified(documents_df, model).count() >= 2 * min(
        most_landmarks, 300
    )


def test_tied_scores_resolve_to_first_language(model):
    tied_model = LanguageModel(("a", "b"), model.weights[:, [0, 0]], model.max_order)
    assert tied_model.predict(pa.array([generate_sentence("ka", 1)])).field(
        "lang_pred"
    ).to_pylist() == ["a"]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    reports = []
    for label in ("ka", "unheard-of"):
        held_out_mask = [
            zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in LABELLED_DOCUMENTS
        ]
        rows = [
            row | {"lang": label} if is_held_out else row
            for row, is_held_out in zip(LABELLED_DOCUMENTS, held_out_mask)
        ]
        create_documents_df(spark, rows).write.parquet(
            str(tmp_path / label / "documents.parquet")
        )
        reports.append(to_multiset(jobs.language_report(spark, str(tmp_path / label))))
    assert reports[0] == reports[1]

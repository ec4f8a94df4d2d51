"""Identify languages by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the distinct byte n-grams, up to a maximum length, that
two texts share, normalized by the number in each text. With the Nyström
method, texts are compared with only a few hundred landmark texts. One regression per language is
trained one-vs-rest, with a target of 1 for that language and 0 for the others.

The executors aggregate the normal equations, whose size depends only on the number of landmarks.
The landmarks and their coefficients are then folded into one weight matrix, so a block of texts is
scored with a single matrix product. With many languages that matrix would be larger than its two
factors, so they are stored separately and applied in sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    row_number,
    xxhash64,
)

from volkeeper.llm.corpus import valid_text
from volkeeper.llm.runtime import Workspace, configure_session, aggregate_vector
from volkeeper.operators.keyed import lookup_join

UNDETERMINED = "und"
MIN_SCORE = 0.25

# Each landmark takes 32 KB, and each language takes 1 MB in the folded weight matrix.
MAX_LANDMARKS = 1024
MAX_FOLDED_LANGUAGES = 64
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_BLOCK_TEXTS = 64
# The landmark bitmap is unpacked this many features at a time.
_BLOCK_FEATURES = 1 << 14
_STRIDE_BYTES = 1 << 20
_LETTER_PATTERN = r"\p{L}"
# Maps every non-letter ASCII byte to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one weight per n-gram feature and language.

    If ``holders`` is set, ``weights`` has one row per landmark instead, and ``holders`` is a packed
    bitmap that records which landmarks contain each feature.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    max_order: int
    holders: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text. Texts must be valid UTF-8."""
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages and has_letter.any():
            blocks = self._scores(texts.filter(has_letter))
            predictions = [
                (block.argmax(axis=1), block.max(axis=1).clip(0, 1)) for block in blocks
            ]
            best_index[has_letter], score[has_letter] = map(
                np.concatenate, zip(*predictions)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays(
            [labels, score.round(4)], ["lang_pred", "score"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        table = pa.table(
            {
                "lang": pa.array(self.languages, pa.string()),
                "weights": pa.array(
                    [column.tobytes() for column in self.weights.T], pa.binary()
                ),
            }
        )
        if self.holders is not None:
            bitmap_row = pa.table(
                [[None], [self.holders.tobytes()]], schema=table.schema
            )
            table = pa.concat_tables([table, bitmap_row])
        model_df = spark.createDataFrame(table).withColumn(
            "max_order", lit(self.max_order)
        )
        model_df.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        saved = spark.read.parquet(path).toArrow().sort_by("lang").to_pydict()
        weights_by_lang = dict(zip(saved["lang"], saved["weights"]))
        bitmap_bytes = weights_by_lang.pop(None, None)
        landmark_bitmap = bitmap_bytes and np.frombuffer(
            bitmap_bytes, np.uint8
        ).reshape(_N_FEATURES, -1)
        weights = np.array(
            [np.frombuffer(column, np.float32) for column in weights_by_lang.values()]
        )
        return cls(
            tuple(weights_by_lang),
            weights.T.copy(),
            max(saved["max_order"], default=1),
            landmark_bitmap,
        )

    def _scores(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if self.holders is None:
            return _multiply_feature_blocks(
                texts, self.max_order, self.weights.__getitem__
            )
        kernels = _compute_kernel_blocks(texts, self.max_order, self.holders)
        return (kernel[:, : len(self.weights)] @ self.weights for kernel in kernels)


def fit_language_model(
    labelled: DataFrame,
    *,
    max_rows: int = 16_000,
    landmarks: int = 256,
    max_order: int = 4,
    ridge: float = 1e-4,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Args:
        max_rows: the maximum number of training texts. Each language gets an equal quota, filled
            with its distinct texts in hash order. If there are more languages than ``max_rows``,
            the most frequent ones get one text each.
        landmarks: the number of training texts to use as landmarks. If there are more languages
            than this, up to ``MAX_LANDMARKS`` of the most frequent get one landmark each, and any
            others are fitted using those landmarks.
        max_order: the maximum n-gram length, in bytes.
        ridge: the L2 regularization strength of each regression, per training text.
    """
    spark = labelled.sparkSession
    valid_df = (
        labelled.select(valid_text(), "lang")
        .dropna()
        .filter(col("text").rlike(_LETTER_PATTERN))
    )
    valid_df = valid_df.withColumn("lot", xxhash64("text") / 2.0**64 + 0.5)
    with Workspace(spark, "language") as workspace:
        distinct_count = approx_count_distinct("lot").alias("n")
        counts = workspace.step(valid_df.groupBy("lang").agg(distinct_count))
        counts = counts.orderBy(desc("n"), "lang").limit(max_rows)
        top_languages = [row.lang for row in counts.collect()]
        languages = tuple(sorted(top_languages))
        if not languages:
            return LanguageModel((), np.zeros((_N_FEATURES, 0), np.float32), max_order)
        examples = workspace.step(
            _sample_training_examples(valid_df, counts, max_rows // len(languages))
        )
        landmark_df = examples.filter(
            col("rank") <= max(landmarks // len(languages), 1)
        )
        landmark_df = landmark_df.filter(
            col("lang").isin(top_languages[:MAX_LANDMARKS])
        )
        landmark_bitmap, n_landmarks = _build_landmark_bitmap(landmark_df, max_order)
        gram, moments, n_rows = _build_normal_equations(
            examples, languages, landmark_bitmap, max_order
        )
    landmark_kernel = sum(
        block.T.astype(np.float32) @ block
        for block in _iter_unpacked_blocks(landmark_bitmap)
    )
    landmark_kernel = landmark_kernel.astype(float)
    # Dividing by the landmark norms normalizes the kernel and keeps the system well scaled.
    norms = np.sqrt(landmark_kernel.diagonal()[:n_landmarks])
    system = (gram + ridge * n_rows * landmark_kernel)[
        :n_landmarks, :n_landmarks
    ] / np.outer(norms, norms)
    solution = np.linalg.lstsq(
        system, moments[:n_landmarks] / norms[:, None], rcond=1e-10
    )[0]
    coefficients = solution / norms[:, None]
    if len(languages) > MAX_FOLDED_LANGUAGES:
        return LanguageModel(
            languages, coefficients.astype(np.float32), max_order, landmark_bitmap
        )
    weights = [
        block[:, :n_landmarks] @ coefficients
        for block in _iter_unpacked_blocks(landmark_bitmap)
    ]
    return LanguageModel(
        languages, np.concatenate(weights, dtype=np.float32), max_order
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score``, based only on its full text.

    The score is the top language's regression output, clipped to [0, 1]. Ties go to the language
    that comes first in code-point order. A text that is null or has no letters is labelled ``und``
    with score 0, as is every text if the model has no languages.
    """
    prediction = _predict_language(documents.sparkSession, model)
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score`` in one of the model's languages.

    A model with no languages cannot score texts, so every text that contains a letter is kept.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER_PATTERN))
    prediction = _predict_language(documents.sparkSession, model)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def extract_ngram_features(text: bytes, max_order: int) -> np.ndarray:
    """Return the sorted, distinct indices of a lower-cased text's hashed n-gram features."""
    letters = np.frombuffer(
        b" %b " % text.translate(_LETTER_TRANSLATION_TABLE), np.uint8
    )
    present = np.zeros(_N_FEATURES, bool)
    for start in range(0, len(letters), _STRIDE_BYTES):
        chunk = letters[start : start + _STRIDE_BYTES + max_order - 1].astype(np.uint32)
        hashes = np.zeros_like(chunk)
        for shift in range(min(max_order, len(chunk))):
            hashes = (hashes[: len(chunk) - shift] + chunk[shift:]) * np.uint32(
                0x9E3779B1
            )
            present[(hashes >> (32 - _FEATURE_BITS)).astype(np.intp)] = True
    return np.flatnonzero(present)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    configure_session(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return identify(valid_text())


def _extract_batch_features(texts: pa.Array, max_order: int) -> list[np.ndarray]:
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    return [extract_ngram_features(text, max_order) for text in lowercased.to_pylist()]


def _multiply_feature_blocks(
    texts: pa.Array, max_order: int, get_rows: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per feature.

    Each block of texts is multiplied by only the rows for the features that occur in it.
    """
    feature_to_column = np.empty(_N_FEATURES, np.intp)
    for start in range(0, len(texts), _BLOCK_TEXTS):
        text_features = _extract_batch_features(
            texts[start : start + _BLOCK_TEXTS], max_order
        )
        feature_mask = np.zeros(_N_FEATURES, bool)
        feature_mask[np.concatenate(text_features)] = True
        features = np.flatnonzero(feature_mask)
        feature_to_column[features] = np.arange(len(features))
        presence = np.zeros((len(text_features), len(features)), np.float32)
        for row, indices in zip(presence, text_features):
            row[feature_to_column[indices]] = 1
        chunks = (
            slice(i, i + _BLOCK_FEATURES)
            for i in range(0, len(features), _BLOCK_FEATURES)
        )
        product = sum(
            presence[:, chunk] @ get_rows(features[chunk]) for chunk in chunks
        )
        yield product / np.sqrt([[len(indices)] for indices in text_features])


def _compute_kernel_blocks(
    texts: pa.Array, max_order: int, landmark_bitmap: np.ndarray
) -> Iterator[np.ndarray]:
    return _multiply_feature_blocks(
        texts,
        max_order,
        lambda features: np.unpackbits(landmark_bitmap[features], axis=1),
    )


def _sample_training_examples(
    valid_df: DataFrame, counts: DataFrame, quota: int
) -> DataFrame:
    """Return the first ``quota`` distinct texts per language, ranked by the ``lot`` hash column.

    Before the shuffle, ``counts`` is used to downsample each selected language to about twice the
    quota.
    """
    sampled = lookup_join(valid_df, broadcast(counts), "lang").filter(
        f"lot * n <= {2 * quota + 50}"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    ranked = sampled.distinct().withColumn("rank", rank).filter(col("rank") <= quota)
    parallelism = valid_df.sparkSession.sparkContext.defaultParallelism
    return ranked.select("text", "lang", "rank").repartition(
        min(parallelism, 64), "rank"
    )


def _build_landmark_bitmap(
    landmark_df: DataFrame, max_order: int
) -> tuple[np.ndarray, int]:
    """Return the packed feature-by-landmark presence bitmap and the number of landmarks."""

    @arrow_udf("binary")
    def pack_features(texts: pa.Array) -> pa.Array:
        bitmaps = (
            np.bincount(indices, minlength=_N_FEATURES)
            for indices in _extract_batch_features(texts, max_order)
        )
        return pa.array(
            [np.packbits(bitmap).tobytes() for bitmap in bitmaps], pa.binary()
        )

    rows = sorted(landmark_df.select("lang", "rank", pack_features("text")).collect())
    landmark_bitmap = np.zeros((_N_FEATURES, -(-len(rows) // 8)), np.uint8)
    for i, (_, _, bitmap) in enumerate(rows):
        landmark_bitmap[:, i // 8] |= (
            np.unpackbits(np.frombuffer(bitmap, np.uint8)) << 7 - i % 8
        )
    return landmark_bitmap, len(rows)


def _iter_unpacked_blocks(landmark_bitmap: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, _N_FEATURES, _BLOCK_FEATURES):
        yield np.unpackbits(landmark_bitmap[start : start + _BLOCK_FEATURES], axis=1)


def _build_normal_equations(
    examples: DataFrame,
    languages: tuple[str, ...],
    landmark_bitmap: np.ndarray,
    max_order: int,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return K'K, K'Y and the row count, for the example-landmark kernel K and one-hot labels Y."""
    broadcast_bitmap = examples.sparkSession.sparkContext.broadcast(landmark_bitmap)
    width = 8 * landmark_bitmap.shape[1]

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        kernel = np.concatenate(
            list(
                _compute_kernel_blocks(batch["text"], max_order, broadcast_bitmap.value)
            )
        )
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        products = sums[:-1].reshape(-1, width)
        products[:width] += kernel.T @ kernel
        np.add.at(products, width + labels, kernel)
        sums[-1] += len(kernel)

    sums = aggregate_vector(
        examples.select("text", "lang"),
        accumulate,
        width * (width + len(languages)) + 1,
        float,
    )
    products = sums[:-1].reshape(-1, width)
    return products[:width], products[width:].T, sums[-1]

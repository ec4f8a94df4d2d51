"""Filter texts using two heuristic rules and a classifier trained on labelled examples.

The classifier is a logistic regression on hashed word and character n-grams. Training shards are
fitted in parallel on the executors and their weights are averaged (Mann et al., "Efficient
Large-Scale Distributed Training of Conditional Maximum Entropy Models", 2009). The margins are then
calibrated on held-out examples with Platt scaling, so scores are probabilities and thresholds are
comparable across models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    exp,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from volkeeper.llm.corpus import valid_text
from volkeeper.llm.runtime import Workspace, configure_session
from volkeeper.llm.text_signals import N_FEATURES, TextBlock
from volkeeper.operators.keyed import lookup_join
from volkeeper.operators.sieve import KeyBloomFilter

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Hold out one in every N examples for calibration.
_CALIBRATION_INTERVAL = 5
# Approximate shard size in characters. A text's length is capped at the maximum size of its feature
# vector. Each shard sends 1 MB of weights to the driver, and there are at most _MAX_SHARDS shards.
_SHARD_CHARACTERS = 3_000_000
_MAX_SHARDS = 64
_EPOCHS = 12
_LEARNING_RATE = 8.0
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for filtering and grading texts.

    Attributes:
        min_words: minimum word count to pass the rules.
        max_repeat_percent: maximum percentage of words in repeated passages to pass the rules.
        keep: minimum quality probability to keep a text that passes the rules.
        high: minimum quality probability for the grade ``high``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    keep: float = 0.5
    high: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """N-gram feature weights, with the slope and intercept that map a weighted sum to log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, block: TextBlock) -> np.ndarray:
        return (
            self.slope * block.vectors().dot(self.weights).astype(float)
            + self.intercept
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        row = {
            "weights": self.weights.tobytes(),
            "slope": self.slope,
            "intercept": self.intercept,
        }
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        weights, slope, intercept = spark.read.parquet(path).first()
        return cls(np.frombuffer(weights, np.float32), slope, intercept)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, *, max_rows: int = 10_000
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_rows`` labelled ids are sampled in hash order, each with its full text. Duplicate
    ids are reduced to their lowest label and first text in code point order. Other label values,
    null ids and ids without a document are ignored. With no training examples, the model predicts
    0.5 for every text.
    """
    model = QualityModel(np.zeros(N_FEATURES, np.float32))
    with Workspace(documents.sparkSession, "quality") as workspace:
        examples = workspace.step(
            _sample_training_examples(documents, labels, max_rows)
        )
        is_held_out = pmod(F.hash("doc_id"), lit(_CALIBRATION_INTERVAL)) == 0
        if shard_results := _fit_all_shards(examples.filter(~is_held_out)):
            sizes, weights = zip(*shard_results)
            avg_weights = np.average(weights, axis=0, weights=sizes).astype(np.float32)
            model = QualityModel(avg_weights[:-1], intercept=float(avg_weights[-1]))
        log_odds = _compute_signals(documents.sparkSession, model)["log_odds"]
        held_out = sorted(
            examples.filter(is_held_out).select(log_odds, "quality").collect()
        )
    slope, offset = fit_platt_scaling(*np.array(held_out, float).reshape(-1, 2).T)
    return replace(model, slope=slope, intercept=slope * model.intercept + offset)


def score_quality(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Score each row based only on its full text, treating null as empty.

    Returns ``doc_id``, the :class:`TextBlock` counts, ``base_failed`` (whether the counts violate a
    rule), ``kept`` (whether the row passes the filter), ``score`` (the probability that the text is
    good) and ``grade``. The grade is ``low`` for rejected rows, otherwise ``middle`` or ``high``.
    Score thresholds are inclusive.
    """
    signals = _compute_signals(documents.sparkSession, model).alias("signals")
    return _apply_thresholds(documents.select("doc_id", signals), thresholds)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, with all their columns."""
    signals = _compute_signals(documents.sparkSession, model).alias("signals")
    scored = _apply_thresholds(
        documents.select(struct("*").alias("row"), signals), thresholds
    )
    return scored.filter("kept").select("row.*")


def evaluate_calibration(
    documents: DataFrame,
    labels: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = Thresholds(),
    *,
    bands: int = 10,
) -> DataFrame:
    """Evaluate a model's scores against held-out labels to help choose thresholds.

    Scores are split into ``bands`` equal-width bins, with boundary values in the upper bin. Each bin
    containing a labelled row that passes the rules reports its lower bound ``least_score``, its row
    count ``documents``, ``mean_score`` and the positive rate ``good_share``. The last two are close
    for a calibrated model. ``precision`` and ``recall`` are computed over those rows with
    ``least_score`` as the threshold; recall is null if there are no positives. Labels are handled as
    in :func:`fit_quality_model` but are not sampled, and duplicate document rows are all counted.
    """
    valid_labels = (
        _filter_valid_labels(labels)
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    with Workspace(documents.sparkSession, "calibration") as workspace:
        valid_labels = workspace.result(
            valid_labels.withColumn("doc_id", col("doc_id").cast("bigint"))
        )
    texts = KeyBloomFilter(valid_labels, "doc_id").caught(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    scored = score_quality(texts, model, thresholds).filter("NOT base_failed")
    bin_sql = f"least(floor(CAST(score AS DECIMAL(5, 4)) * {bands:d}), {bands - 1:d})"
    cumulative_window = "OVER (ORDER BY least_score DESC)"
    return (
        lookup_join(scored, valid_labels, "doc_id", "inner")
        .groupBy(expr(f"double({bin_sql}) / {bands:d} AS least_score"))
        .agg(
            expr("count(*) AS documents"),
            expr("avg(score) AS mean_score"),
            expr("sum(quality) AS good"),
        )
        .selectExpr(
            "* EXCEPT (good)",
            "good / documents AS good_share",
            f"sum(good) {cumulative_window} / sum(documents) {cumulative_window} AS precision",
            f"try_divide(sum(good) {cumulative_window}, sum(good) OVER ()) AS recall",
        )
    )


def fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that best calibrate the log-odds to held-out labels.

    Both are regularized towards the identity transform, so a small sample has little effect and
    perfectly separable labels do not make the model overconfident.
    """
    inputs = np.stack([log_odds, np.ones_like(log_odds)], axis=1)
    prior = np.array([1.0, 0.0])
    # Using an upper bound on the Hessian makes every step lower the loss (Böhning and Lindsay, 1988).
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params = prior
    for _ in range(500):
        params = params - inv_hessian @ (
            inputs.T @ (_sigmoid(inputs @ params) - labels) + params - prior
        )
    return float(params[0]), float(params[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_signals(spark: SparkSession, model: QualityModel) -> Column:
    """Return a struct column with the text's ``COUNT_COLUMNS`` and ``log_odds``."""
    configure_session(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(
        ", ".join([*(f"{name} bigint" for name in COUNT_COLUMNS), "log_odds double"])
    )
    def extract_signals(texts: pa.Array) -> pa.Array:
        block_signals = [
            [
                *(getattr(block, name) for name in COUNT_COLUMNS),
                broadcast_model.value.log_odds(block),
            ]
            for block in TextBlock.cut_from(texts)
        ]
        return pa.StructArray.from_arrays(
            map(np.concatenate, zip(*block_signals)), [*COUNT_COLUMNS, "log_odds"]
        )

    return extract_signals(valid_text())


def _apply_thresholds(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Select the first column, followed by the counts, flags, score and grade from ``signals``."""
    n_words = col("signals.n_words")
    score = F.round(1 / (1 + exp(-df.signals.log_odds)), 4)
    too_repetitive = (
        100 * col("signals.n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    fails_rules = (n_words < thresholds.min_words) | too_repetitive
    is_kept = ~fails_rules & (score >= thresholds.keep)
    grade = (
        when(~is_kept, "low").when(score >= thresholds.high, "high").otherwise("middle")
    )
    return df.select(
        df.columns[0],
        *(f"signals.{name}" for name in COUNT_COLUMNS),
        fails_rules.alias("base_failed"),
        is_kept.alias("kept"),
        score.alias("score"),
        grade.alias("grade"),
    )


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    return valid_labels.select("doc_id", col("quality").cast("int"))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``quality`` and ``text`` for the first ``max_rows`` labelled ids by hash.

    Labels are downsampled to about twice ``max_rows`` ids before the shuffle.
    """
    valid_labels = _filter_valid_labels(labels).withColumn(
        "lot", xxhash64("doc_id") / 2.0**64 + 0.5
    )
    n_ids = valid_labels.select(approx_count_distinct("doc_id")).scalar()
    downsampled = valid_labels.filter(col("lot") * n_ids <= 2 * max_rows + 50)
    deduplicated = downsampled.groupBy("lot", "doc_id").agg(
        F.min("quality").alias("quality")
    )
    sampled_labels = deduplicated.orderBy("lot", "doc_id").limit(max_rows)
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "quality").agg(F.min(valid_text()).alias("text"))


def _fit_all_shards(examples: DataFrame) -> list[tuple[int, np.ndarray]]:
    """Fit each shard and return its example count and weights, with the bias term last."""
    total_chars = (
        examples.selectExpr(f"sum(least(length(text) + 1, {N_FEATURES}))").first()[0]
        or 1
    )
    n_shards = min(-(-total_chars // _SHARD_CHARACTERS), _MAX_SHARDS)
    shard_results = (
        examples.withColumn(
            "shard", pmod(xxhash64("doc_id"), lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .mapInArrow(_fit_shard, "shard int, size bigint, weights binary")
    )
    return [
        (row.size, np.frombuffer(row.weights, np.float32))
        for row in sorted(shard_results.collect())
    ]


def _fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit one shard by SGD with learning rate decay. The example order depends only on the ids."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).sort_by("doc_id")
    blocks = (
        block for texts in table["text"].chunks for block in TextBlock.cut_from(texts)
    )
    vectors = [vector for block in blocks for vector in block.vectors()]
    labels = table["quality"].to_pylist()
    rng = np.random.default_rng(0)
    weights = np.zeros(N_FEATURES + 1, np.float32)
    for epoch in range(_EPOCHS):
        learning_rate = _LEARNING_RATE * (1 - epoch / _EPOCHS)
        weights *= (1 - learning_rate * _L2_PENALTY) ** len(vectors)
        for i in rng.permutation(len(vectors)):
            feature_indices, values = vectors[i]
            active_weights = weights[feature_indices]
            error = float(labels[i] - _sigmoid(active_weights @ values + weights[-1]))
            weights[feature_indices] = active_weights + learning_rate * error * values
            weights[-1] += learning_rate * error / 16
    shard_info = {"shard": table["shard"].chunk(0)[:1], "size": [len(table)]}
    yield pa.record_batch(shard_info | {"weights": [weights.tobytes()]})

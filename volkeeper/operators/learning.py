"""Regression models that predict backup duration and failure from volume features and past runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from volkeeper.functions.times import seconds_between, timestamp_sql
from volkeeper.operators.keyed import lookup_join
from volkeeper.session import checkpoint_df, run_concurrently
from volkeeper.sources.files import Folder

# Feature hashing bounds the model size regardless of the number of volume types.
_NUM_HASHED_FEATURES = 256
# L2 regularization strength, expressed as a number of uninformative runs. It prevents overconfident
# predictions for a small fleet, and its effect diminishes as the training set grows.
_PRIOR_RUNS = 5
_VOLUME_STATS_SCHEMA = "volume_id string, runs bigint, label_sum double"

_VOLUME_FEATURES = {
    "type_and_mode": "concat_ws('/', volume_type, IF(incremental, 'incremental', 'full'))",
    "size_unknown": "double(size_gb IS NULL)",
    "log_size": "log1p(greatest(size_gb, 0))",
    "log_size_squared": "pow(log1p(greatest(size_gb, 0)), 2)",
    "incremental_log_size": "IF(incremental, log1p(greatest(size_gb, 0)), 0)",
}


@dataclass(frozen=True)
class PredictionTarget:
    """Definition of a prediction target. All expressions are SQL.

    Attributes:
        family: the distribution that the regression assumes for the label.
        label: the label expression for a :func:`build_training_examples` row.
        known_at: the time at which the label became known.
        record_features: features from the ``runs`` and ``label_sum`` of the volume's other runs.
        estimate: converts the regression's ``prediction`` to the target's original units.
        untrained_estimate: the fallback estimate when there is no training data.
    """

    family: str
    label: str
    known_at: str
    record_features: dict[str, str]
    estimate: str
    untrained_estimate: float


# Durations are skewed. Fitting on a log scale targets the median, which minimizes the absolute
# error.
DURATION_TARGET = PredictionTarget(
    family="gaussian",
    label="log1p(actual_s)",
    known_at="available_at",
    record_features={
        "usual_time": "label_sum / (runs + 3)",
        "record_weight": "runs / (runs + 3)",
    },
    estimate="greatest(round(expm1(least(prediction, 20)), 3), 0.001)",
    untrained_estimate=60.0,
)

FAILURE_TARGET = PredictionTarget(
    family="binomial",
    label="double(failed)",
    known_at="ended_at",
    record_features={
        "failures": "log1p(label_sum)",
        "successes": "log1p(runs - label_sum)",
    },
    estimate="round(prediction, 6)",
    untrained_estimate=0.5,
)


def build_training_examples(runs: DataFrame, volumes: DataFrame) -> DataFrame:
    """Enrich each run with its volume's size and type, its ``actual_s`` and a ``failed`` flag."""
    return (
        lookup_join(
            runs, volumes.select("volume_id", "size_gb", "volume_type"), "volume_id"
        )
        .withColumn(
            "actual_s", seconds_between("started_at", "available_at").cast("double")
        )
        .selectExpr("*", "end_status = 'error' AS failed")
    )


@dataclass(frozen=True)
class RunModel:
    """A fitted regression and the per-volume run statistics (``record``) used for its features.

    The statistics have one row per volume, so they are joined as a DataFrame and never collected.
    """

    target: PredictionTarget
    record: DataFrame
    regression: PipelineModel | None

    @classmethod
    def fit(
        cls, target: PredictionTarget, runs: DataFrame, cutoff: datetime
    ) -> RunModel:
        """Fit on the :func:`build_training_examples` rows labeled before ``cutoff``."""
        training = runs.filter(
            f"{target.known_at} < {timestamp_sql(cutoff)}"
        ).selectExpr("*", f"{target.label} AS label")
        volume_stats = training.groupBy("volume_id").agg(
            F.expr("count(*) AS runs"), F.expr("sum(label) AS label_sum")
        )
        n_examples = training.count()
        if n_examples == 0:
            return cls(target, volume_stats, None)
        # Exclude each run's own label from its volume's statistics to avoid target leakage.
        leave_one_out = lookup_join(training, volume_stats, "volume_id").withColumns(
            {"runs": F.expr("runs - 1"), "label_sum": F.expr("label_sum - label")}
        )
        feature_cols = [*_VOLUME_FEATURES, *target.record_features]
        hasher = FeatureHasher(
            inputCols=feature_cols,
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = GeneralizedLinearRegression(
            family=target.family, regParam=_PRIOR_RUNS / n_examples
        )
        vectors = hasher.transform(_with_features(leave_one_out, target)).select(
            "label", "features"
        )
        return cls(
            target,
            volume_stats,
            PipelineModel([hasher, regression.fit(checkpoint_df(vectors))]),
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add an ``estimate`` column to rows from :func:`build_training_examples`."""
        if self.regression is None:
            return runs.withColumn("estimate", lit(self.target.untrained_estimate))
        features = _with_features(
            lookup_join(runs, self.record, "volume_id"), self.target
        )
        predictions = self.regression.transform(features)
        return predictions.selectExpr(
            *runs.columns, f"{self.target.estimate} AS estimate"
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already contain a model."""
        write_tasks = [partial(self.record.write.parquet, f"{path}/record")]
        if self.regression is not None:
            write_tasks.append(partial(self.regression.save, f"{path}/regression"))
        run_concurrently(self.record.sparkSession, write_tasks)

    @classmethod
    def load(cls, spark: SparkSession, target: PredictionTarget, path: str) -> RunModel:
        """Load a model written by :meth:`save`."""
        volume_stats = spark.read.schema(_VOLUME_STATS_SCHEMA).parquet(f"{path}/record")
        is_trained = Folder(spark, path).exists("regression")
        return cls(
            target,
            volume_stats,
            PipelineModel.load(f"{path}/regression") if is_trained else None,
        )


def _with_features(runs: DataFrame, target: PredictionTarget) -> DataFrame:
    feature_exprs = _VOLUME_FEATURES | target.record_features
    return runs.fillna(0, ["runs", "label_sum"]).selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )

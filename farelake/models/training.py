"""Trip-level linear models, trained with Spark ML on pre-aggregated groups of trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import timestamp_ntz_literal
from farelake.operators.shape import union_all
from farelake.sources.schemas import PICKUP
from farelake.storage.files import Ledger
from farelake.storage.scratch import create_literal_df, materialize
from farelake.storage.tables import Warehouse

SCORING_START = date(2024, 3, 1)


def split_by_pickup(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips by pickup time into a training set (before ``cutoff``) and a scoring set (on or after it)."""
    return trips.filter(F.col(PICKUP) < timestamp_ntz_literal(cutoff)), trips.filter(
        F.col(PICKUP) >= timestamp_ntz_literal(cutoff)
    )


@dataclass(frozen=True)
class TripModel:
    """A linear model with one-hot encoded features (``categories``) and numeric features (``numbers``).

    Both map feature names to SQL expressions. Categorical values may be null or unseen; numeric values must
    be finite. ``shrinkage`` is the regularization strength, expressed as a number of extra groups, and keeps
    low-volume zones near the mean. With no training data, the model predicts the mean of ``prior_labels``.
    """

    name: str
    shrinkage: float
    prior_labels: Sequence[float]
    categories: Mapping[str, str]
    numbers: Mapping[str, str] = field(default_factory=dict)

    def train(
        self, warehouse: Warehouse, trips: DataFrame, label: str, estimator: Predictor
    ) -> PipelineModel:
        """Fit ``estimator`` to the SQL expression ``label`` and save the model.

        Trips are read once and aggregated to one weighted row per combination of categories (and per
        class for a classifier), so the cost of each training iteration does not grow with the trip count.
        """
        group_cols = list(self.categories)
        avg_cols = list(self.numbers)
        if isinstance(estimator, Classifier):
            group_cols.append("label")
        else:
            avg_cols.append("label")
        grouped = (
            self._features(trips)
            .withColumn("label", F.expr(label).cast("double"))
            .groupBy(*group_cols)
        )
        means = [F.avg(name).alias(name) for name in avg_cols]
        training_df = materialize(
            union_all(
                [
                    grouped.agg(F.expr("double(count(*)) AS weight"), *means),
                    self._prior(trips),
                ]
            )
        )

        # Scale by group count rather than trip count so duplicate records do not weaken regularization.
        reg_param = self.shrinkage / training_df.count()
        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in self.categories]
            for suffix in ("index", "flags")
        )
        stages = [
            StringIndexer(
                inputCols=list(self.categories),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, *self.numbers], outputCol="features"
            ),
            estimator.setParams(
                weightCol="weight", regParam=reg_param, standardization=False
            ),
        ]
        model = Pipeline(stages=stages).fit(training_df)
        # Save each version to its own directory so a failed save leaves the previous model intact.
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        model.save(f"{self._path(warehouse)}/{version}")
        Ledger(warehouse.spark, self._path(warehouse)).record(version)
        # Reload to drop the training summary: it holds the session, which is not serializable after observing a query.
        return self.load(warehouse)

    def load(self, warehouse: Warehouse) -> PipelineModel:
        """Load the latest saved model version."""
        model_dir = self._path(warehouse)
        return PipelineModel.load(
            f"{model_dir}/{max(Ledger(warehouse.spark, model_dir).names())}"
        )

    def apply(self, model: PipelineModel, trips: DataFrame) -> DataFrame:
        """Add the model's output columns, such as ``prediction``, to ``trips`` without a shuffle."""
        return model.transform(self._features(trips))

    def _features(self, trips: DataFrame) -> DataFrame:
        category_exprs = [
            f"nvl(string({sql}), 'unknown') AS {name}"
            for name, sql in self.categories.items()
        ]
        return trips.selectExpr(
            "*",
            *category_exprs,
            *(f"{sql} AS {name}" for name, sql in self.numbers.items()),
        )

    def _prior(self, trips: DataFrame) -> DataFrame:
        """Build one additive smoothing row per prior label, in a dedicated category to avoid biasing the others."""
        placeholders = ["prior"] * len(self.categories) + [0.0] * len(self.numbers)
        schema = dict.fromkeys(self.categories, "string") | dict.fromkeys(
            (*self.numbers, "label", "weight"), "double"
        )
        return create_literal_df(
            trips.sparkSession,
            [(*placeholders, label, 1.0) for label in self.prior_labels],
            schema,
        )

    def _path(self, warehouse: Warehouse) -> str:
        return warehouse.path("models", self.name)

"""Predict whether a trip paid by card receives a tip. Cash tips are not recorded."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.models.training import SCORING_START, TripModel, split_by_pickup
from farelake.plans.cleaning import HAS_PLAUSIBLE_DISTANCE, filter_billed
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP, ROUTE
from farelake.storage.tables import Warehouse

PAID_BY_CARD = 1

# Amount columns are excluded to avoid target leakage, since the total includes the tip.
TIP_MODEL = TripModel(
    "tip_likelihood",
    shrinkage=1,
    prior_labels=(0.0, 1.0),
    categories={
        "vendor": "vendorid",
        "zone": "pulocationid",
        "time_of_day": f"hour({PICKUP}) div 2",
        "distance_band": f"if({HAS_PLAUSIBLE_DISTANCE}, floor(2 * sqrt(trip_distance)), NULL)",
    },
)


def filter_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to billed card trips with a known tip amount and add the ``tipped`` label."""
    card_trips = filter_billed(trips, PICKUP, "tip_amount").filter(
        F.col("payment_type") == PAID_BY_CARD
    )
    return card_trips.withColumn("tipped", F.col("tip_amount") > 0)


def train(warehouse: Warehouse, trips: DataFrame) -> PipelineModel:
    """Fit the model on the card trips in ``trips`` and save it."""
    return TIP_MODEL.train(
        warehouse, filter_card_trips(trips), "tipped", LogisticRegression(tol=1e-3)
    )


def predict(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add a ``tip_probability`` column to ``trips``."""
    probability = vector_to_array(F.col("probability"))[1].alias("tip_probability")
    return TIP_MODEL.apply(model, trips).select(*trips.columns, probability)


def tip_likelihood_model(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    cutoff: date = SCORING_START,
) -> DataFrame:
    """Train and save a tip classifier on the card trips before ``cutoff``, then score the later trips.

    Returns one row per holdout card trip, with the ``tipped`` label and the predicted probability.
    """
    train_trips, holdout_trips = split_by_pickup(
        SourceFolder(spark, source_dir).trips(), cutoff
    )
    scored = predict(
        train(Warehouse(spark, root), train_trips), filter_card_trips(holdout_trips)
    )
    return scored.select(
        "vendorid", PICKUP, *ROUTE, "trip_distance", "tipped", "tip_probability"
    )

"""Semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic classifier uses content features and another uses metadata features. In each round, both
score all unlabelled documents, and each is refitted with the other's high-confidence pseudo-labels.
Finally, their scores are calibrated on held-out ground-truth labels and combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import read_table
from farelake.llm.quality_views import (
    FEATURE_DIMENSIONS,
    build_feature_views,
    feature_matrix,
)
from farelake.operators.lookup import lookup_join
from farelake.operators.shape import union_all
from farelake.storage.scratch import ddl, materialize, releasing_scratch

_TEACHER_VIEWS = {"content": "metadata", "metadata": "content"}
_L2_PENALTIES = {"content": 0.1, "metadata": 2.0}
_NUM_FOLDS = 3
# Sized so that the features of one batch fit in the CPU cache.
_SCORING_BATCH_SIZE = 1000


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training limits and the score threshold for keeping a document.

    About ``max_labelled`` labelled documents are sampled for training. In each of ``rounds``, each view
    supplies about ``pseudo_labels`` more whose predicted class probability is at least ``confidence``,
    weighted by ``pseudo_weight`` relative to a ground-truth label. Samples are selected by a hash of the
    document ID and capped at twice their target size.
    """

    max_labelled: int = 10_000
    rounds: int = 3
    pseudo_labels: int = 1000
    confidence: float = 0.95
    pseudo_weight: float = 0.2
    min_score: float = 0.5


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _predict_log_odds(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return features @ coefficients[1:] + coefficients[0]


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    prior: float = 0.0,
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return the intercept followed by the slopes.

    ``penalty`` is the L2 regularization strength, which shrinks the slopes toward ``prior``.
    """
    design = np.column_stack([np.ones(len(features)), features])
    prior_mean = np.append(0.0, np.full(features.shape[1], prior))
    penalties = np.append(0.01, np.full(features.shape[1], penalty))

    def loss(beta: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ beta))
            + penalties @ (beta - prior_mean) ** 2 / 2
        )

    coefficients = np.zeros_like(prior_mean)
    for _ in range(50):
        probabilities = _sigmoid(design @ coefficients)
        scaled = (
            design * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        gradient = design.T @ (weights * (labels - probabilities)) - penalties * (
            coefficients - prior_mean
        )
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
        current_loss = loss(coefficients)
        if gradient @ step < 1e-4:
            break
        while loss(coefficients + step) > current_loss:
            step /= 2
        coefficients = coefficients + step
    return coefficients


def _fit_view(
    view: str, examples: pa.Table, held_out_fold: int | None = None
) -> np.ndarray:
    weights = examples["weight"].to_numpy() * (
        examples["fold"].to_numpy() != held_out_fold
    )
    return fit_logistic(
        feature_matrix(examples, view),
        examples["label"].to_numpy(),
        weights,
        _L2_PENALTIES[view],
    )


def _score_documents(views: DataFrame, models: dict[str, np.ndarray]) -> DataFrame:
    """Return ``row``, ``doc_id`` and each model's log odds, dropping the feature columns."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _SCORING_BATCH_SIZE):
                rows = batch.slice(offset, _SCORING_BATCH_SIZE)
                log_odds = {
                    f"{view}_odds": _predict_log_odds(
                        feature_matrix(rows, view), models[view]
                    )
                    for view in models
                }
                yield pa.record_batch(
                    {"row": rows["row"], "doc_id": rows["doc_id"]} | log_odds
                )

    schema = {"row": "bigint", "doc_id": "bigint"} | {
        f"{view}_odds": "double" for view in models
    }
    return views.select("row", "doc_id", *models).mapInArrow(score_batches, ddl(schema))


def _draw(df: DataFrame, fraction: Column | float, size: int, seed: int) -> DataFrame:
    """Sample ``fraction`` of the rows by ID hash for training, capped at twice the expected ``size``."""
    hashed = df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    )
    sample = hashed.filter(F.col("draw") < fraction).orderBy("draw").limit(2 * size)
    return sample.selectExpr(
        "row",
        "draw",
        "int(label) AS label",
        "double(weight) AS weight",
        "int(fold) AS fold",
    )


def _collect_examples(views: DataFrame, sample: DataFrame) -> pa.Table:
    """Join ``sample`` to its features and collect the result as an Arrow table."""
    return (
        views.select("row", *FEATURE_DIMENSIONS)
        .join(F.broadcast(sample), "row")
        .toArrow()
        .sort_by("draw")
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, np.ndarray],
    positive_rate: float,
    config: CoTrainingConfig,
    round_num: int,
) -> dict[str, pa.Table]:
    """Sample each view's pseudo-labels from the other's confident predictions, preserving class ratios if possible."""
    margin = float(np.log(config.confidence / (1 - config.confidence)))
    predictions = {
        view: F.expr(f"IF(abs({view}_odds) >= {margin}, int({view}_odds > 0), NULL)")
        for view in models
    }
    scored = materialize(_score_documents(unlabelled, models))
    scored = scored.withColumns(
        {"weight": F.lit(config.pseudo_weight), "fold": F.lit(-1)}
    )
    confident_counts = scored.agg(
        *(
            F.array(
                *(F.count_if(predictions[view] == label) for label in (0, 1))
            ).alias(view)
            for view in models
        )
    ).first()
    samples = []
    for view, teacher in _TEACHER_VIEWS.items():
        fractions = (
            config.pseudo_labels
            * np.array([1 - positive_rate, positive_rate])
            / np.maximum(confident_counts[teacher], 1)
        )
        candidates = scored.withColumn("label", predictions[teacher])
        sample = _draw(
            candidates,
            F.get(F.lit(fractions.tolist()), F.col("label")),
            config.pseudo_labels,
            round_num,
        )
        samples.append(sample.withColumn("pupil", F.lit(view)))
    examples = _collect_examples(unlabelled, union_all(samples))
    return {
        view: examples.filter(pc.equal(examples["pupil"], view)).drop_columns("pupil")
        for view in _TEACHER_VIEWS
    }


def _predict_out_of_fold(
    view: str, examples: pa.Table, labelled: pa.Table
) -> np.ndarray:
    """Return the log odds of each labelled document from a model trained without its fold."""
    features = feature_matrix(labelled, view)
    folds = labelled["fold"].to_numpy()
    return np.choose(
        folds,
        [
            _predict_log_odds(features, _fit_view(view, examples, fold))
            for fold in range(_NUM_FOLDS)
        ],
    )


def _build_linear_predictor(coefficients: np.ndarray, *terms: Column) -> Column:
    return sum(
        (term * float(slope) for slope, term in zip(coefficients[1:], terms)),
        F.lit(float(coefficients[0])),
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return per-view and combined probabilities of good quality, plus a ``kept`` flag, for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Documents with null, invalid or
    conflicting labels are treated as unlabelled. Null text is scored as an empty string, a null source
    or language is its own category, and duplicate rows get identical scores. If there are no labels,
    every ``score`` is 0.5 and all documents are kept.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    views = lookup_join(
        build_feature_views(docs),
        materialize(mean_labels.filter("label IN (0, 1)")),
        "doc_id",
    )
    views = materialize(views.withColumn("row", F.monotonically_increasing_id()))
    unlabelled = views.filter("label IS NULL")
    labelled_df = views.filter("label IS NOT NULL").selectExpr(
        "*", "1 AS weight", f"pmod(hash(doc_id), {_NUM_FOLDS}) AS fold"
    )
    labelled = _collect_examples(
        labelled_df,
        _draw(
            labelled_df,
            config.max_labelled / max(labelled_df.count(), 1),
            config.max_labelled,
            seed=0,
        ),
    )
    y_true = labelled["label"].to_numpy()
    unit_weights = np.ones(len(labelled))

    examples = dict.fromkeys(FEATURE_DIMENSIONS, labelled)
    models = {view: _fit_view(view, labelled) for view in FEATURE_DIMENSIONS}
    for round_num in range(1, config.rounds + 1):
        with releasing_scratch(docs.sparkSession):
            pseudo_labelled = _select_pseudo_labels(
                unlabelled,
                models,
                (y_true.sum() + 1) / (len(y_true) + 2),
                config,
                round_num,
            )
        for view, new_examples in pseudo_labelled.items():
            examples[view] = pa.concat_tables(
                [examples[view], new_examples], promote_options="default"
            )
            models[view] = _fit_view(view, examples[view])

    oof_log_odds = {
        view: _predict_out_of_fold(view, examples[view], labelled)[:, None]
        for view in FEATURE_DIMENSIONS
    }
    calibrators = {
        view: fit_logistic(
            oof_log_odds[view], y_true, unit_weights, penalty=1.0, prior=1.0
        )
        for view in FEATURE_DIMENSIONS
    }
    calibrated = np.column_stack(
        [
            _predict_log_odds(oof_log_odds[view], calibrators[view])
            for view in FEATURE_DIMENSIONS
        ]
    )
    ensemble = fit_logistic(calibrated, y_true, unit_weights, penalty=1.0, prior=0.5)

    log_odds = {
        f"{view}_score": _build_linear_predictor(
            calibrators[view], F.col(f"{view}_odds")
        )
        for view in FEATURE_DIMENSIONS
    }
    log_odds = {
        "score": _build_linear_predictor(ensemble, *log_odds.values())
    } | log_odds
    probabilities = [
        (1 / (1 + F.exp(-value))).alias(name) for name, value in log_odds.items()
    ]
    return (
        _score_documents(views, models)
        .select("doc_id", *probabilities)
        .withColumn("kept", F.col("score") >= config.min_score)
    )


def cotrained_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score document quality by co-training content and metadata classifiers on a partially labelled corpus."""
    return classify_quality(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "labels"),
    )

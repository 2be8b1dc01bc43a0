"""Train a document quality classifier from few labels using co-training (Blum and Mitchell, COLT 1998).

One logistic regression uses text content features, the other page metadata. In each round, each model pseudo-labels a
uniform sample of all the unlabelled documents it predicts with high confidence, and these extend the other's training
set. A held-out set of labelled documents is used to calibrate both models and to weight them in the final score.

Texts are scanned once into a feature table. Only the labelled sample and each round's new examples are collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from lotledger.distributed.joins import lookup_join
from lotledger.functions.columns import derive, named
from lotledger.llm.features import (
    SHAPE_SIZE,
    Lexicon,
    build_features_column,
    to_view_matrices,
)
from lotledger.llm.rows import bounded_sample, hint_build_side, hash_uniform
from lotledger.schemas import require_columns
from lotledger.sources.scratch import materialize

VIEWS = ("content_score", "metadata_score")

# Shape features can be anomalous in either direction, so they get linear spline knots at these standard deviations.
_KNOTS = np.array([-2, -1, -0.5, 0, 0.5, 1, 2], np.float32)
_SPLINE_COLUMNS = (0, SHAPE_SIZE)
_MIN_SCALE = 0.02
_PENALTY = 20.0
_CALIBRATION_PENALTY = 1.0
_CALIBRATION_STRIDE = 4
_MAX_NEWTON_STEPS = 100
_CHUNK_ROWS = 1024
# Each round first scores this many documents per requested example, then grows the sample by this factor as needed.
_WIDENING = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Uses at most `max_labelled` labelled rows and `rounds` * `round_examples` pseudo-labels.

    A prediction is confident if its calibrated probability is at least `confidence`. `label` names the label column
    (1 for good, 0 for bad), and `categories` are SQL expressions for the metadata view's categorical features.
    """

    label: str = "quality"
    categories: Sequence[str] = ("source", "lang")
    max_labelled: int = 10_000
    rounds: int = 3
    round_examples: int = 1000
    confidence: float = 0.95
    threshold: float = 0.5
    seed: int = 0


class _Examples(NamedTuple):
    inputs: np.ndarray
    labels: np.ndarray

    def where(self, mask: np.ndarray) -> "_Examples":
        return _Examples(self.inputs[mask], self.labels[mask])

    def plus(self, other: "_Examples") -> "_Examples":
        return _Examples(*map(np.concatenate, zip(self, other)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _linear_predict(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this keeps the summation order independent of how rows are batched.
    return (inputs * weights[1:]).sum(axis=1) + weights[0]


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    """Split rows into array views of at most `_CHUNK_ROWS` rows to keep intermediate arrays small."""
    return np.split(rows, range(_CHUNK_ROWS, len(rows), _CHUNK_ROWS))


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, penalty: float, prior_weight: float = 0
) -> np.ndarray:
    """Return the intercept and weights fitted by damped Newton, with L2 regularization towards `prior_weight`."""
    design = np.column_stack([np.ones(len(inputs)), inputs])
    prior = np.append(0.0, np.full(inputs.shape[1], prior_weight))
    penalties = np.append(0.1, np.full(inputs.shape[1], penalty))

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum() + penalties @ (
            weights - prior
        ) ** 2 / 2

    weights = prior
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (probs - targets) + penalties * (weights - prior)
        weighted_chunks = map(
            np.multiply,
            _split_into_chunks(design),
            _split_into_chunks(np.sqrt(probs * (1 - probs))[:, None]),
        )
        step = np.linalg.solve(
            sum(chunk.T @ chunk for chunk in weighted_chunks) + np.diag(penalties),
            gradient,
        )
        if step @ gradient < 1e-4:
            return weights
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError(
        f"a logistic regression did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on columns of log odds. With few labels the result stays near their unweighted mean."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    return _fit_logistic_regression(
        log_odds, targets, _CALIBRATION_PENALTY, 1 / log_odds.shape[1]
    )


class _ViewClassifier:
    """A calibrated logistic regression classifier for one feature view."""

    def __init__(self, training: _Examples, held_out: _Examples, n_spline_columns: int):
        inputs = (
            training.inputs
            if len(training.labels)
            else np.zeros((1, training.inputs.shape[1]), np.float32)
        )
        self.centre = inputs.mean(axis=0)
        self.scale = inputs.std(axis=0) + _MIN_SCALE
        self.bent_columns = n_spline_columns
        self.weights = _fit_logistic_regression(
            self._expanded(training.inputs), training.labels, _PENALTY
        )
        intercept, slope = _calibrate(
            self.log_odds(held_out.inputs)[:, None], held_out.labels
        )
        self.weights = np.append(
            intercept + slope * self.weights[0], slope * self.weights[1:]
        )

    def _expanded(self, inputs: np.ndarray) -> np.ndarray:
        standardized = (inputs - self.centre) / self.scale
        return np.hstack(
            [
                standardized,
                *(
                    np.abs(standardized[:, : self.bent_columns] - knot)
                    for knot in _KNOTS
                ),
            ]
        )

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                _linear_predict(self.weights, self._expanded(chunk))
                for chunk in _split_into_chunks(inputs)
            ]
        )


class QualityModel:
    """An ensemble of both view classifiers with its lexicon. `examples` holds each view's training set size."""

    def __init__(
        self,
        lexicon: Lexicon,
        training: Sequence[_Examples],
        held_out: Sequence[_Examples],
    ):
        self.lexicon = lexicon
        self.examples = [len(examples.labels) for examples in training]
        self._views = list(map(_ViewClassifier, training, held_out, _SPLINE_COLUMNS))
        self._blend = _calibrate(
            self._log_odds([examples.inputs for examples in held_out]),
            held_out[0].labels,
        )

    def _log_odds(self, matrices: Sequence[np.ndarray]) -> np.ndarray:
        return np.column_stack(
            [view.log_odds(inputs) for view, inputs in zip(self._views, matrices)]
        )

    def chances(self) -> Column:
        """Return a struct of each view's probability of label 1 and the ensemble `score`, computed from `features`."""

        def predict_proba(features: pa.Array) -> pa.Array:
            log_odds = self._log_odds(to_view_matrices(features, self.lexicon))
            probs = [
                _sigmoid(values)
                for values in (*log_odds.T, _linear_predict(self._blend, log_odds))
            ]
            return pa.StructArray.from_arrays(probs, [*VIEWS, "score"])

        schema = ", ".join(f"{name} double" for name in (*VIEWS, "score"))
        return arrow_udf(predict_proba, schema).asNondeterministic()("features")

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace the `features` column with the score columns from `chances`."""
        return (
            features_df.withColumn("features", self.chances())
            .select("*", "features.*")
            .drop("features")
        )


def extract_features(
    docs: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return each document's `doc_id`, a hash `key` that distinguishes documents sharing an id, and `features`."""
    key = named(key=f"xxhash64({', '.join(['doc_id', 'text', *config.categories])})")
    features = build_features_column(config.categories).alias("features")
    return require_columns(docs, ["doc_id", "text"], "documents").select(
        "doc_id", *key, features
    )


def _collect_examples(
    features_df: DataFrame, labelled_df: DataFrame, max_rows: int, seed: int
) -> pa.Table:
    """Sample up to `max_rows` distinct (`key`, `label`) rows and collect them with their `features`."""
    sample_df = bounded_sample(
        materialize(labelled_df.distinct()), "key", max_rows, seed
    )
    rows = (
        features_df.select("key", "features")
        .join(broadcast(sample_df), "key")
        .distinct()
        .toArrow()
    )
    return rows.sort_by([(column, "ascending") for column in labelled_df.columns])


def _examples_by_view(rows: pa.Table, lexicon: Lexicon) -> list[_Examples]:
    labels = rows["label"].to_numpy()
    return [
        _Examples(inputs, labels)
        for inputs in to_view_matrices(rows["features"].combine_chunks(), lexicon)
    ]


def _propose_pseudo_labels(
    model: QualityModel, features_df: DataFrame, confidence: float
) -> DataFrame:
    """Return each view's confident `label` for the other view (`student`), unless that view confidently disagrees."""
    view_structs = [
        f"struct({view} AS student, {VIEWS[1 - view]} AS taught, {VIEWS[view]} AS believed)"
        for view in (0, 1)
    ]
    scored_df = features_df.withColumn("chances", model.chances()).select(
        "key", "features", "chances.*"
    )
    candidates_df = derive(
        scored_df.selectExpr("*", f"inline(array({', '.join(view_structs)}))"),
        label="int(taught > 0.5)",
    )
    confident_df = candidates_df.where(
        f"abs(taught - label) <= {1 - confidence}D AND abs(believed - label) < {confidence}D"
    )
    return confident_df.select("key", "student", "label", "features").distinct()


class _UnlabelledPool:
    """Unlabelled documents, randomly ordered per round. One scan materializes the initial sample for every round."""

    def __init__(self, rows: DataFrame, config: CoTrainingConfig):
        self._rows, self._settings = rows, config
        self._draws = [
            hash_uniform(str(config.seed + round_index + 1), "key")
            for round_index in range(config.rounds)
        ]
        self._share = _WIDENING * config.round_examples / max(rows.count(), 1)
        self._heads = materialize(
            rows.where(" OR ".join(f"{draw} < {self._share}D" for draw in self._draws))
        )

    def first_offers(self, model: QualityModel, round_index: int) -> pa.Table:
        """Collect the first `round_examples` pseudo-labels in a round's order, growing the sample only as needed."""
        draw = expr(self._draws[round_index])
        limit = self._settings.round_examples
        pool_df, fraction = self._heads, self._share
        while True:
            pseudo_labels_df = _propose_pseudo_labels(
                model, pool_df.where(draw < fraction), self._settings.confidence
            )
            sample = (
                pseudo_labels_df.orderBy(draw, "key", "student").limit(limit).toArrow()
            )
            if len(sample) == limit or fraction >= 1:
                return sample.sort_by([("key", "ascending"), ("student", "ascending")])
            pool_df = self._rows
            fraction = _WIDENING * fraction


def _build_initial_examples(
    rows: pa.Table,
) -> tuple[Lexicon, list[_Examples], list[_Examples]]:
    """Return a lexicon and per-view training and calibration sets. The lexicon is fitted on training rows only."""
    is_held_out = np.arange(1, len(rows) + 1) % _CALIBRATION_STRIDE == 0
    training_rows = rows.filter(~is_held_out)
    lexicon = Lexicon(
        training_rows["features"].combine_chunks(), training_rows["label"].to_numpy()
    )
    return (
        lexicon,
        _examples_by_view(training_rows, lexicon),
        _examples_by_view(rows.filter(is_held_out), lexicon),
    )


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Fit a model on materialized `extract_features` output. Null, conflicting and unmatched labels are ignored."""
    require_columns(labels, ["doc_id", config.label], "labels")
    int_labels_df = labels.selectExpr("doc_id", f"int({config.label}) AS label")
    labels_by_doc = int_labels_df.where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).groupBy("doc_id")
    consensus_df = materialize(
        labels_by_doc.agg(*named(label="if(min(label) = max(label), min(label), NULL)"))
    )
    joined_df = lookup_join(features_df, hint_build_side(consensus_df), ["doc_id"])
    labelled_df = joined_df.where("label IS NOT NULL").select("key", "label")
    rows = _collect_examples(features_df, labelled_df, config.max_labelled, config.seed)
    lexicon, training, held_out = _build_initial_examples(rows)
    model = QualityModel(lexicon, training, held_out)
    if not config.rounds:
        return model
    unlabelled_pool = _UnlabelledPool(
        features_df.join(hint_build_side(consensus_df.dropna()), "doc_id", "left_anti"),
        config,
    )
    seen_pairs: set[tuple[int, int]] = set()
    for round_index in range(config.rounds):
        rows = unlabelled_pool.first_offers(model, round_index)
        key_student_pairs = list(
            zip(rows["key"].to_pylist(), rows["student"].to_pylist())
        )
        for student, examples in enumerate(_examples_by_view(rows, lexicon)):
            is_new = np.array(
                [
                    pair[1] == student and pair not in seen_pairs
                    for pair in key_student_pairs
                ],
                bool,
            )
            training[student] = training[student].plus(examples.where(is_new))
        seen_pairs.update(key_student_pairs)
        model = QualityModel(lexicon, training, held_out)
    return model


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    flaws: Sequence[str] = (),
) -> DataFrame:
    """Return one row per document with `doc_id`, `content_score`, `metadata_score`, `score` and a `kept` flag.

    Scores are predicted probabilities that the document is good; a document's own label does not override them. A
    score equal to the threshold is kept. With no valid labels, every score is 0.5.

    `flaws` names additional label columns, such as `toxic`, that are 1 where a document has that flaw. Each gets its
    own co-trained model and adds a `<flaw>_score` and a `<flaw>` flag that is true above the threshold. Well-written
    text can have a flaw, so these do not affect `kept`: filter on `kept AND NOT toxic` to apply both.

    Null text is treated as empty, a null category as its own category, and a row without an id as unlabelled. Rows are
    deduplicated for training, but every row is scored. Texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    features_df = materialize(extract_features(docs, config))
    quality_model, *flaw_models = (
        co_train(features_df, labels, replace(config, label=name))
        for name in (config.label, *flaws)
    )
    score_names = [f"{flaw}_score" for flaw in flaws]
    flaw_scores = (
        model.chances()["score"].alias(name)
        for model, name in zip(flaw_models, score_names)
    )
    scored_df = features_df.select(
        "doc_id", quality_model.chances().alias("good"), *flaw_scores
    )
    flaw_flags = named(
        **{flaw: f"{flaw}_score > {config.threshold}D" for flaw in flaws}
    )
    return scored_df.select(
        "doc_id",
        "good.*",
        *named(kept=f"good.score >= {config.threshold}D"),
        *score_names,
        *flaw_flags,
    )

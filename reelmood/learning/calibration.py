"""Calibrates classifier margins into probabilities using Platt scaling on labelled texts (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    size,
    when,
)

from reelmood.functions.movie import POSITIVE
from reelmood.learning.model import Model
from reelmood.learning.objective import MAX_ITERATIONS, NotConverged
from reelmood.learning.scoring import with_prediction, with_scores
from reelmood.operators.reviews import with_reviews
from reelmood.workspace import truncate_lineage

# The slope cannot be estimated if the range of the margins is this small.
MIN_SPREAD = 1e-9
# Newton's method converges quadratically, so the error is negligible after a step this small.
CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Sigmoid:
    """The calibration curve ``1 / (1 + exp(-slope * z - shift))``, where ``z = (margin - centre) / unit``."""

    centre: float
    unit: float
    slope: float = 0.0
    shift: float = 0.0

    def log_odds(self, margin: Column) -> Column:
        """Return the log odds that a text with this margin is positive."""
        return self.slope * (margin - self.centre) / self.unit + self.shift

    def probability(self, margin: Column) -> Column:
        """Return the probability that a text with this margin is positive."""
        return 1 / (1 + exp(-self.log_odds(margin)))


def fit_sigmoid(labelled: DataFrame, model: Model) -> Sigmoid | None:
    """Fit a sigmoid to ``text`` and ``label`` rows by minimizing cross-entropy, or return None for degenerate data.

    The targets are smoothed away from 0 and 1, so a finite minimum exists even if the margins separate the labels.
    """
    is_positive = col("label") == POSITIVE
    margin = col("margin")
    margins = truncate_lineage(
        with_prediction(labelled, model).select("label", "margin")
    )
    num_positive, num_negative, mean_margin, margin_range = margins.agg(
        count_if(is_positive),
        count_if(~is_positive),
        avg(margin),
        F.max(margin) - F.min(margin),
    ).first()
    if not num_positive or not num_negative or margin_range <= MIN_SPREAD:
        return None
    target = when(is_positive, (num_positive + 1) / (num_positive + 2)).otherwise(
        1 / (num_negative + 2)
    )
    examples = margins.select("margin", target.alias("target"))
    params = np.zeros(2)
    step = np.zeros(2)
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        loss, next_step = _newton_step(
            examples, Sigmoid(mean_margin, margin_range, *(params + step).tolist())
        )
        params, step, best_loss = (
            (params + step, next_step, loss)
            if loss <= best_loss
            else (params, step / 2, best_loss)
        )
        if np.abs(step).max() <= CONVERGENCE_TOLERANCE:
            return Sigmoid(mean_margin, margin_range, *(params + step).tolist())
    raise NotConverged("calibration")


def expected_scores(movies: DataFrame, model: Model, sigmoid: Sigmoid) -> DataFrame:
    """Return each reviewed movie's ``review_count`` and ``expected_score`` (10 times the mean positive probability)."""
    probability_sum = aggregate(
        "scores.margin", lit(0.0), lambda acc, margin: acc + sigmoid.probability(margin)
    )
    return with_scores(
        with_reviews(movies), "reviews.content", {"scores": model}
    ).select(
        "movie_id",
        size("scores").alias("review_count"),
        (10 * probability_sum / size("scores")).alias("expected_score"),
    )


def _newton_step(examples: DataFrame, sigmoid: Sigmoid) -> tuple[float, np.ndarray]:
    """Return the sigmoid's cross-entropy loss and the Newton update for its slope and shift."""
    margin, target = col("margin"), col("target")
    z = (margin - sigmoid.centre) / sigmoid.unit
    log_odds = sigmoid.log_odds(margin)
    p = sigmoid.probability(margin)
    cross_entropy = (
        greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds))) - target * log_odds
    )
    summands = [
        cross_entropy,
        (p - target) * z,
        p - target,
        *(p * (1 - p) * z**power for power in (2, 1, 1, 0)),
    ]
    loss, *derivatives = examples.agg(*map(F.sum, summands)).first()
    return loss, -np.linalg.solve(np.reshape(derivatives[2:], (2, 2)), derivatives[:2])

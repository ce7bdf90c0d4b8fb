import math
import random

import pytest

from tabvote.functions.logits import logit_to_label
from tabvote.operators.metrics import (
    accuracy,
    find_early_stop,
    log_loss,
    mark_early_stop,
)
from tests.support import assert_same_rows, create_df


def test_metrics_are_unclipped_and_skip_null_and_nan_rows(spark):
    scores = create_df(
        spark,
        "y int, z double",
        (0, -1000.0),
        (1, 0.0),
        (1, 2.0),
        (0, 1000.0),
        (1, math.nan),
        (None, 1.0),
    )
    assert tuple(
        accuracy(scores.withColumn("p", logit_to_label("z")), "y", "p").first()
    ) == (4, 2, 0.5)
    assert tuple(log_loss(scores, "y", "z").first()) == pytest.approx((4, 250.205019))


def test_early_stopping_does_not_count_tie_as_improvement():
    assert find_early_stop(
        [0.6, 0.5, 0.5, 0.55, 0.52, 0.51, 0.53, 0.4], patience=5
    ) == (7, 2)
    assert find_early_stop(
        [0.6, 0.5, 0.5, 0.55, 0.52, 0.51, 0.49, 0.6], patience=5
    ) == (None, 7)


def test_mark_early_stop_matches_find_early_stop(spark):
    rng, expected = random.Random(3), []
    for fit_id in range(200):
        losses = [float(rng.randrange(8)) for _ in range(rng.randint(1, 12))]
        stop_step = find_early_stop(losses, patience=3).step
        seen_losses = losses[:stop_step]
        best_idx = seen_losses.index(min(seen_losses))
        expected += [
            (
                fit_id,
                10 * i,
                loss,
                i < len(seen_losses),
                i + 1 == stop_step,
                i == best_idx,
            )
            for i, loss in enumerate(losses)
        ]
    curves_df = create_df(
        spark, "fit int, step int, loss double", *(row[:3] for row in expected)
    )
    assert_same_rows(
        mark_early_stop(curves_df, ["fit"], "step", "loss", patience=3), expected
    )

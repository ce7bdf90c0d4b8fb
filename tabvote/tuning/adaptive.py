"""Bayesian search with the tree-structured Parzen estimator (Bergstra et al., 2011).

Finished trials are split into the top-scoring fraction and the rest, with a kernel density estimate for each group.
Points are sampled around the top trials, and the one with the highest top-to-rest density ratio is proposed next.
Candidates are proposed in batches so that the cluster can run several fits concurrently.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np

from tabvote.tuning.search import Candidate, HyperparameterSearch
from tabvote.tuning.spaces import SEARCH_SPACES, DEFAULT_NUM_TRIALS, SearchSpace

RANDOM_STARTUP_TRIALS = 10
TRIALS_PER_BATCH = 5
TOP_TRIAL_FRACTION = 0.25
CANDIDATES_PER_PROPOSAL = 24


def adaptive_search(
    search: HyperparameterSearch,
    spaces: Mapping[str, SearchSpace] = SEARCH_SPACES,
    num_trials: int = DEFAULT_NUM_TRIALS,
    batch_size: int = TRIALS_PER_BATCH,
) -> list[Candidate]:
    """Run ``num_trials`` trials per model family and return their candidates.

    Startup trials have no score history and are sampled at random. Proposals depend only on the seed and earlier
    scores, so a restarted search proposes its stored trials again and skips them.
    """
    evaluated: list[Candidate] = []
    batch_starts = [
        0,
        *range(
            min(RANDOM_STARTUP_TRIALS, math.ceil(num_trials / 3)),
            num_trials,
            batch_size,
        ),
    ]
    for start, end in zip(batch_starts, [*batch_starts[1:], num_trials]):
        proposals = []
        for family, space in spaces.items():
            prior_candidates = [
                candidate for candidate in evaluated if candidate.model_family == family
            ]
            history = [
                (json.loads(candidate.params), search.outcomes[candidate].score or 0.0)
                for candidate in prior_candidates
            ]
            for trial_no in range(start, end):
                params = propose(
                    space,
                    history,
                    np.random.default_rng([search.seed, trial_no, *family.encode()]),
                )
                proposals.append(Candidate(None, family, trial_no, json.dumps(params)))
        search.run(proposals)
        evaluated += proposals
    return evaluated


def propose(
    space: SearchSpace,
    history: Sequence[tuple[Mapping, float]],
    rng: np.random.Generator,
) -> dict:
    """Return the next parameters to evaluate, given a history of (params, score) pairs."""
    if history:
        ranked = sorted(history, key=lambda trial: -trial[1])
        points = np.array(
            [
                [
                    dimension.position_of(params[name])
                    for name, dimension in space.items()
                ]
                for params, _ in ranked
            ]
        )
        top_points, other_points = np.split(
            points, [math.ceil(TOP_TRIAL_FRACTION * len(points))]
        )
        samples = rng.normal(
            rng.choice(top_points, CANDIDATES_PER_PROPOSAL),
            _scott_bandwidth(top_points),
        )
        # Reflect out-of-bounds samples back into the unit cube.
        samples = np.abs((samples + 1) % 2 - 1)
        position = samples[
            np.argmax(_density(samples, top_points) / _density(samples, other_points))
        ]
    else:
        position = rng.random(len(space))
    return {
        name: dimension.value_at(coordinate)
        for (name, dimension), coordinate in zip(space.items(), position.tolist())
    }


def _scott_bandwidth(points: np.ndarray) -> float:
    """Return the kernel bandwidth by Scott's rule, assuming points are uniformly distributed over the unit cube."""
    num_points, num_dimensions = points.shape
    return math.sqrt(1 / 12) * (num_points + 1) ** (-1 / (num_dimensions + 4))


def _density(samples: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Evaluate the Gaussian KDE of ``points`` at ``samples``, mixed with a uniform prior weighted as one point."""
    bandwidth = _scott_bandwidth(points)
    kernels = np.exp(-(((samples[:, None] - points) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return (1 + kernels.prod(-1).sum(-1)) / (1 + len(points))

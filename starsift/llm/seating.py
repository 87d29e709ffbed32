"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process, vectorised over all dishes.

Predictions depend on a seating arrangement only through the table count of each dish, so only those counts are sampled.
With discount ``d`` and strength ``s``, the likelihood of a restaurant with ``T`` tables includes the factor
``s (s + d) ... (s + (T-1) d)``, which couples its dishes. That factor is a gamma integral. Given the auxiliary variable
``g ~ Gamma(s/d + T)``, the dishes are conditionally independent: one with ``c`` customers and parent probability ``p``
has ``t`` tables with probability proportional to ``S(c, t) (d g p)^t``, where ``S`` are generalised Stirling numbers.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

from starsift.llm.arrays import find_run_starts

# Stirling numbers are tabulated up to this many customers. Above it, table counts are approximately normal.
MAX_TABULATED_CUSTOMERS = 512
ODDS_PER_BATCH = 1 << 19

# Candidate values for the strength parameter, with a uniform prior.
STRENGTH_GRID = 10 ** np.linspace(-2, 8, 101)

# Restaurants whose customer counts have the same bit length share a strength.
SIZE_CLASSES = 64


def estimate_discount(seen_once: float, seen_twice: float) -> float:
    """Estimate the discount from counts of counts (Ney, Essen and Kneser, 1994), smoothed to stay within (0, 1)."""
    return (seen_once + 1) / (seen_once + 2 * seen_twice + 2)


def size_class(customers: np.ndarray) -> np.ndarray:
    """Return each restaurant's size class: the bit length of its customer count."""
    return np.frexp(np.asarray(customers, float))[1]


def initial_tables(customers: np.ndarray, discount: float) -> np.ndarray:
    """Return initial table counts for the Markov chain, using the growth rate ``customers ** discount``."""
    return np.rint(customers**discount).astype(np.int64)


def sample_new_table_weights(
    tables: np.ndarray, strength: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the new-table weight ``d g`` for each restaurant."""
    return discount * rng.standard_gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count ``t`` with probability proportional to ``S(customers, t) * weight^t``."""
    tables = np.minimum(customers, 1)
    log_weights = np.log(np.maximum(weights, 1e-300))
    order = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS))
    order = order[np.argsort(customers[order].astype(np.uint16), kind="stable")]
    stirling = log_stirling(int(customers[order].max(initial=1)), discount)
    for start, stop in pairwise([*find_run_starts(customers[order]), len(order)]):
        count = int(customers[order[start]])
        for dish_idx in np.array_split(
            order[start:stop], 1 + (stop - start) * count // ODDS_PER_BATCH
        ):
            logits = (
                stirling[count, 1 : count + 1, None]
                + np.arange(1, count + 1)[:, None] * log_weights[dish_idx]
            )
            cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[dish_idx] = 1 + (
                cumulative < rng.random(len(dish_idx)) * cumulative[-1]
            ).sum(axis=0)
    needs_approx = customers > MAX_TABULATED_CUSTOMERS
    tables[needs_approx] = _sample_table_counts_approx(
        customers[needs_approx], log_weights[needs_approx], discount, rng
    )
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)``, the log total weight of all seatings of ``c <= max_customers`` customers at ``t`` tables."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for customers in range(max_customers):
        log_s[customers + 1, 1:] = log_s[customers, :-1]
        tables = np.arange(1, customers + 1)
        existing_table_term = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers + 1, tables], existing_table_term
        )
    return log_s


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute the log-likelihood of each ``STRENGTH_GRID`` value per size class. It is additive across restaurants."""
    unique_pairs, frequencies = np.unique(
        (customers + 1j * tables)[customers > 1], return_counts=True
    )
    customers = unique_pairs.real[:, None]
    tables = unique_pairs.imag[:, None]
    table_term = _log_gamma(STRENGTH_GRID / discount + tables) - _log_gamma(
        STRENGTH_GRID / discount
    )
    customer_term = _log_gamma(STRENGTH_GRID + customers) - _log_gamma(STRENGTH_GRID)
    log_likelihood = np.zeros((SIZE_CLASSES, len(STRENGTH_GRID)))
    np.add.at(
        log_likelihood,
        size_class(unique_pairs.real),
        frequencies[:, None] * (table_term - customer_term),
    )
    return log_likelihood


def sample_strengths(
    log_likelihood: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a strength for each size class from its posterior, using the Gumbel-max trick."""
    return STRENGTH_GRID[
        (log_likelihood + rng.gumbel(size=log_likelihood.shape)).argmax(axis=1)
    ]


def _sample_table_counts_approx(
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample from a normal approximation at the saddle point of the generating function ``exp(w (1 - (1-z)^d) / d)``.

    The first customer always opens a table. ``z`` is found by bisection on its log-odds.
    """
    remaining_customers = customers - 1
    log_odds = np.zeros(len(customers))
    for step in 2.0 ** np.arange(12, -30, -1):
        log_one_minus_z = -np.logaddexp(0, log_odds)
        log_odds += np.where(
            log_weights + log_odds + discount * log_one_minus_z
            < np.log(remaining_customers),
            step,
            -step,
        )
    mean = (
        -np.exp(log_weights)
        / discount
        * np.expm1(-discount * np.logaddexp(0, log_odds))
    )
    variance = mean - remaining_customers * np.exp(
        -np.logaddexp(0, np.log1p(-discount) + log_odds)
    )
    return 1 + np.clip(
        np.rint(rng.normal(mean, np.sqrt(np.maximum(variance, 0)))),
        0,
        remaining_customers,
    ).astype(np.int64)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.lgamma, values.flat), float, values.size).reshape(
        values.shape
    )

"""Tail probabilities for a gene's score statistic, which is far from normal with few carriers or few cases."""

import math
import sys

import numpy as np

# Use the normal approximation within this many standard deviations of the mean.
NORMAL_APPROX_CUTOFF = 2.0

_BISECTION_STEPS = 60
_QUADRATURE_POINTS = 21

# Outcomes that differ only by rounding error are treated as ties.
_TIE_TOLERANCE = 1e-9


def exact_two_sided_p(carriers: np.ndarray, family_variance: float) -> float:
    """Return the exact two-sided p-value for the number of carrier alleles observed in cases.

    `carriers` has one row per carrier: family index, genotype, fitted risk and outcome. Probabilities are summed
    over all outcomes. Relatives share a random intercept, and each carrier's marginal probability equals its fitted risk.
    """
    family, genotype, risk, is_case = carriers.T
    points, weights = np.polynomial.hermite_e.hermegauss(_QUADRATURE_POINTS)
    weights = weights / weights.sum()
    intercepts = math.sqrt(family_variance) * points
    log_odds = np.log(risk / (1 - risk))
    step = intercepts.max()
    for _ in range(_BISECTION_STEPS):
        log_odds += step * np.sign(
            risk - _expit(log_odds[:, None] + intercepts) @ weights
        )
        step /= 2

    pmf = np.ones(1)
    for family_index in np.unique(family):
        family_pmf = np.ones((1, len(points)))
        for dosage, logit in zip(
            genotype[family == family_index].astype(int),
            log_odds[family == family_index],
        ):
            as_control, as_case = (
                np.pad(family_pmf, (shift, (0, 0)))
                for shift in ((0, dosage), (dosage, 0))
            )
            family_pmf = as_control * _expit(-logit - intercepts) + as_case * _expit(
                logit + intercepts
            )
        pmf = np.convolve(pmf, family_pmf @ weights)
    distances = np.abs(np.arange(len(pmf)) - genotype @ risk)
    return min(
        1.0,
        pmf[distances >= distances[round(genotype @ is_case)] - _TIE_TOLERANCE].sum(),
    )


def two_sided_p(z: float, groups: np.ndarray, total_weight: float) -> float:
    """Return the two-sided p-value for the standardised score `z` using a saddlepoint approximation.

    `groups` has one row per carrier group: genotype, fitted risk and size. Each group is modelled
    exactly as binomial. Non-carriers contribute a normal term whose variance is derived from
    `total_weight`, the sum of risk * (1 - risk) over all samples.

    A `z` adjusted for families and covariates can exceed the range attainable by the carriers alone, so the
    p-value is floored at the probability of their most extreme outcome in the direction of `z`.
    """
    if not abs(z) >= NORMAL_APPROX_CUTOFF:
        return math.erfc(abs(z) / math.sqrt(2))
    genotype, risk, size = groups.T
    weight = size * risk * (1 - risk)
    mean = weight @ genotype / total_weight
    centred = genotype - mean
    noncarrier_variance = mean**2 * max(total_weight - weight.sum(), 0)
    score = abs(z) * math.sqrt(weight @ centred**2 + noncarrier_variance)
    tail_probability = sum(
        _upper_tail(score, sign * centred, risk, size, noncarrier_variance)
        for sign in (1, -1)
    )
    min_p_value = math.exp(size @ np.log(np.where(z * centred > 0, risk, 1 - risk)))
    return min(1.0, max(tail_probability, min_p_value, sys.float_info.min))


def _upper_tail(
    score: float,
    genotype: np.ndarray,
    risk: np.ndarray,
    size: np.ndarray,
    noncarrier_variance: float,
) -> float:
    """Evaluate Barndorff-Nielsen's formula where the tilted mean equals `score`. Return 0 if `score` is unattainable."""
    log_odds = np.log(risk / (1 - risk))
    if not noncarrier_variance and score >= (1 - _TIE_TOLERANCE) * (
        size @ (genotype * ((genotype > 0) - risk))
    ):
        return 0.0

    def tilted_mean(tilt: float) -> float:
        return (
            size @ (genotype * (_expit(log_odds + tilt * genotype) - risk))
            + noncarrier_variance * tilt
        )

    low, high = 0.0, 1.0
    while tilted_mean(high) < score:
        low, high = high, 2 * high
    for _ in range(_BISECTION_STEPS):
        tilt = (low + high) / 2
        low, high = (tilt, high) if tilted_mean(tilt) < score else (low, tilt)
    tilted_risk = _expit(log_odds + tilt * genotype)
    variance = (
        size @ (genotype**2 * tilted_risk * (1 - tilted_risk)) + noncarrier_variance
    )
    cumulant = size @ (
        np.log1p(-risk)
        + np.logaddexp(0, log_odds + tilt * genotype)
        - tilt * genotype * risk
    )
    root = math.sqrt(2 * (tilt * score - cumulant - noncarrier_variance * tilt**2 / 2))
    return (
        math.erfc(
            (root + math.log(tilt * math.sqrt(variance) / root) / root) / math.sqrt(2)
        )
        / 2
    )


def _expit(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

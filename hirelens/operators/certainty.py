"""How sure the figures are: intervals of medians, and what changes offer acceptance on its own.

Hires and offers are first counted per value or combination of values, so what is
resampled or solved as a whole is bounded by the calendar or by the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = ["role_level", "department", "source_channel"]
#: Resamples per department; the share of them below a point is then off by 0.05 percentage points or so.
RESAMPLES = 100_000
#: Standard errors on each side of an effect that make a 95% interval.
WIDTH = 1.96


def resampled_medians(values: np.ndarray, counts: np.ndarray, seed: int, resamples: int = RESAMPLES) -> np.ndarray:
    """Medians of random samples with replacement, each as large as the data; values ascend.

    Only the middle of a sample matters, so nothing else is drawn: the places of its
    middle elements are order statistics of uniform numbers, which follow beta distributions.
    """
    total = int(counts.sum())
    rng = np.random.default_rng(seed)
    middle = (total + 1) // 2
    low = rng.beta(middle, total - middle + 1, resamples)
    high = low if total % 2 else low + (1 - low) * rng.beta(1, total - middle, resamples)
    upto = np.cumsum(counts)
    at = [np.minimum(np.searchsorted(upto, place * total), len(values) - 1) for place in (low, high)]
    return (values[at[0]] + values[at[1]]) / 2


def median_intervals(durations: DataFrame, seed: int = 42) -> DataFrame:
    """Median days to hire per department, with a 95% interval from resampling its hires.

    Hires without a duration do not count. The same hires and seed give the same interval, in any order.
    """

    def interval(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("days_to_hire")
        values, counts = days["days_to_hire"].to_numpy(), days["hires"].to_numpy()
        total = int(counts.sum())
        middle = np.searchsorted(np.cumsum(counts), [(total - 1) // 2, total // 2], side="right")
        medians = resampled_medians(values, counts, seed)
        low, high = np.quantile(medians, [0.025, 0.975], method="inverted_cdf")
        return pd.DataFrame(
            {
                "department": days["department"].iloc[:1].to_numpy(),
                "hires": total,
                "median_days": values[middle].mean(),
                "low_days": low,
                "high_days": high,
            }
        )

    timed = durations.where(F.col("days_to_hire").isNotNull())
    per_day = timed.groupBy("department", "days_to_hire").agg(F.count("*").alias("hires"))
    return per_day.groupBy("department").applyInPandas(
        interval, "department string, hires long, median_days double, low_days double, high_days double"
    )


def acceptance_factors(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Effect of each level, department and channel on offer acceptance, with the other two held equal.

    A logistic regression on decided offers, its effects (log odds against the factor's most
    frequent value) drawn towards 0 by half their squares. Takes one row per candidate; NULL is
    a value of its own. There are no rows unless some offers were accepted and some declined.
    """
    decided = offers.where(F.col("accepted").isNotNull()).select("candidate_id", "accepted")
    cells = (
        decided.join(candidates.select("candidate_id", *FACTORS), "candidate_id")
        .groupBy(*FACTORS)
        .agg(F.count("*").alias("offers"), F.count_if("accepted").alias("accepted"))
    )
    # One group of at most a row for each combination of level, department and channel.
    return cells.groupBy().applyInPandas(
        fit_factors,
        "factor string, value string, offers long, accepted long, effect double, std_error double, "
        "low double, high double",
    )


def fit_factors(cells: pd.DataFrame) -> pd.DataFrame:
    """The effects behind the offers and accepted offers of each combination of values."""
    offers, accepted = (cells[name].to_numpy(float) for name in ("offers", "accepted"))
    rows, columns = [], [np.ones(len(cells))]
    for factor in FACTORS:
        # Values in order of their characters, NULL last; the first of the most frequent is the base.
        values = [(bool(missing), "" if missing else value) for value, missing in
                  zip(cells[factor], cells[factor].isna(), strict=True)]
        known = sorted(set(values))
        place = np.array([known.index(value) for value in values])
        base = np.bincount(place, offers).argmax()
        for i, (missing, value) in enumerate(known):
            held = place == i
            column = None if i == base else len(columns)
            if column is not None:
                columns.append(held.astype(float))
            rows.append((factor, None if missing else value, int(offers[held].sum()), int(accepted[held].sum()), column))
    found = pd.DataFrame(rows, columns=["factor", "value", "offers", "accepted", "column"])
    if not 0 < accepted.sum() < offers.sum():
        return found.iloc[:0].assign(effect=0.0, std_error=0.0, low=0.0, high=0.0).drop(columns="column")
    effects, errors = penalised_logit(np.column_stack(columns), offers, accepted)
    at = found.pop("column")
    is_base, at = at.isna().to_numpy(), at.fillna(0).astype(int).to_numpy()
    found["effect"] = np.where(is_base, 0.0, effects[at])
    found["std_error"] = np.where(is_base, np.nan, errors[at])
    found["low"] = found["effect"] - WIDTH * found["std_error"]
    found["high"] = found["effect"] + WIDTH * found["std_error"]
    return found


def penalised_logit(design: np.ndarray, trials: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors by Newton's method; the first column is free of the penalty."""
    penalty = np.ones(design.shape[1])
    penalty[0] = 0

    def loss(at: np.ndarray) -> float:
        z = design @ at
        return trials @ np.logaddexp(0, z) - hits @ z + penalty @ at**2 / 2

    def curvature(chance: np.ndarray) -> np.ndarray:
        return (design.T * (trials * chance * (1 - chance))) @ design + np.diag(penalty)

    at, size = np.zeros(len(penalty)), np.inf
    while size > 1e-10:
        chance = (1 + np.tanh(design @ at / 2)) / 2
        step = np.linalg.solve(curvature(chance), design.T @ (trials * chance - hits) + penalty * at)
        # A full step can overshoot far from the minimum; a shorter one never does.
        while loss(at - step) > loss(at) * (1 + 1e-12):
            step /= 2
        at, size = at - step, np.abs(step).max()
    chance = (1 + np.tanh(design @ at / 2)) / 2
    return at, np.sqrt(np.diag(np.linalg.inv(curvature(chance))))

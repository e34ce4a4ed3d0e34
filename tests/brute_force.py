"""Reference implementations in NumPy and plain Python for jobs that cannot be expressed in SQL."""

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pandas as pd


def ticket(key: int | str) -> int:
    """Return the 32-bit hash that assigns a key to a train/test split and a fold."""
    return int(hashlib.md5(f"123:{key}".encode()).hexdigest()[:8], 16)


def is_training(keys: pd.Series) -> pd.Series:
    return keys.map(ticket) < 0.7 * 2**32


def get_levels_by_frequency(values: pd.Series) -> list[str]:
    return [
        level
        for level, _ in sorted(
            values.value_counts().items(), key=lambda pair: (-pair[1], pair[0])
        )
    ]


def design_matrix(df: pd.DataFrame, numeric_cols, levels_by_col=None) -> pd.DataFrame:
    """Build the intercept, numeric and dummy-encoded columns. Rows with an unknown level are all NaN."""
    terms = {
        "(Intercept)": 1.0,
        **{name: df[name].astype(float) for name in numeric_cols},
    }
    is_known = pd.Series(True, df.index)
    for name, levels in (levels_by_col or {}).items():
        terms |= {
            f"{name}_{level}": (df[name] == level).astype(float)
            for level in levels[:-1]
        }
        is_known &= df[name].isin(levels)
    return pd.DataFrame(terms, df.index).where(is_known, axis=0)


class LeastSquaresFit(NamedTuple):
    coefficients: np.ndarray
    std_errors: np.ndarray
    fitted: np.ndarray
    leverage: np.ndarray
    cooks: np.ndarray
    rss: float
    rank: int
    aic: float


def fit_least_squares(matrix: pd.DataFrame, label: pd.Series) -> LeastSquaresFit:
    x, y = matrix.to_numpy(), label.to_numpy(float)
    scale = np.linalg.norm(x, axis=0)
    pseudoinverse = np.linalg.pinv(x / scale, rcond=1e-12) / scale[:, None]
    coefficients = pseudoinverse @ y
    fitted = x @ coefficients
    leverage = np.einsum("ij,ji->i", x, pseudoinverse)
    n = len(y)
    rank = round(leverage.sum())
    rss = float(((y - fitted) ** 2).sum())
    variance = rss / (n - rank)
    one_minus_leverage = np.where(leverage < 1 - 1e-9, 1 - leverage, np.nan)
    return LeastSquaresFit(
        coefficients=coefficients,
        std_errors=np.sqrt(variance * (pseudoinverse**2).sum(axis=1)),
        fitted=fitted,
        leverage=leverage,
        cooks=(y - fitted) ** 2 * leverage / (rank * variance * one_minus_leverage**2),
        rss=rss,
        rank=rank,
        aic=n * (math.log(2 * math.pi * rss / n) + 1) + 2 * (rank + 1),
    )


def errors(actual, predicted) -> tuple[float, float, float]:
    """Return the mean squared error, mean absolute error and R squared."""
    residuals = np.asarray(actual - predicted)
    return (
        (residuals**2).mean(),
        np.abs(residuals).mean(),
        1 - (residuals**2).mean() / np.asarray(actual).var(),
    )


def logistic(matrix: pd.DataFrame, label: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression by Newton's method and return its coefficients and standard errors."""
    x, y = matrix.to_numpy(), label.to_numpy(float)
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        probability = 1 / (1 + np.exp(-x @ coefficients))
        information = x.T * (probability * (1 - probability)) @ x
        coefficients += np.linalg.solve(information, x.T @ (y - probability))
    return coefficients, np.sqrt(np.diag(np.linalg.inv(information)))


def fit_log_link_glm(matrix: pd.DataFrame, label: pd.Series, family: str) -> tuple:
    """Return the coefficients, standard errors, dispersion, deviance and null deviance of a Poisson or gamma GLM."""
    x, y = matrix.to_numpy(), label.to_numpy(float)
    coefficients = np.append(np.log(y.mean()), np.zeros(x.shape[1] - 1))
    for _ in range(200):
        mean = np.exp(x @ coefficients)
        weights = mean if family == "poisson" else 1.0
        information = x.T * weights @ x
        coefficients += np.linalg.solve(information, x.T @ (weights * (y / mean - 1)))

    def deviance(fitted):
        if family == "poisson":
            return 2 * (y * np.log(np.maximum(y, 1e-300) / fitted) - y + fitted).sum()
        return 2 * (y / fitted - 1 - np.log(y / fitted)).sum()

    dispersion = (
        1.0
        if family == "poisson"
        else ((y / mean - 1) ** 2).sum() / (len(y) - x.shape[1])
    )
    std_errors = np.sqrt(dispersion * np.diag(np.linalg.inv(information)))
    return coefficients, std_errors, dispersion, deviance(mean), deviance(y.mean())


def auc(score: pd.Series, is_positive: pd.Series) -> float:
    positives = score[is_positive].to_numpy()[:, None]
    negatives = score[~is_positive].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def _upper_tail(log_density, statistic: float) -> float:
    # Integrate over the square root of the statistic to remove the density's singularity at zero.
    step = math.sqrt(statistic) / 400_000
    roots = (np.arange(400_000) + 0.5) * step
    return 1 - float((np.exp(log_density(roots**2)) * 2 * roots).sum() * step)


def chi_square_p_value(statistic: float, dof: float) -> float:
    half = dof / 2
    return _upper_tail(
        lambda x: (half - 1) * np.log(x)
        - x / 2
        - half * math.log(2)
        - math.lgamma(half),
        statistic,
    )


def f_p_value(statistic: float, dof_between: float, dof_within: float) -> float:
    a, b = dof_between / 2, dof_within / 2
    constant = (
        a * math.log(a / b) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    )
    return _upper_tail(
        lambda x: constant + (a - 1) * np.log(x) - (a + b) * np.log1p(a * x / b),
        statistic,
    )


def two_sided_t_p_value(statistic: float, dof: float) -> float:
    return f_p_value(statistic**2, 1, dof)

"""Training, calibration and decision threshold selection for the secret detection model."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from random import Random
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, length, lit, pmod, xxhash64

from tallyfit.llm.ordinal import sigmoid
from tallyfit.llm.secret_network import CharacterNetwork, Snippet
from tallyfit.llm.texts import sanitized_text
from tallyfit.sources.storage import checkpoint

MIN_RECALL = 0.99
MAX_EXAMPLES_PER_CLASS = 2_000
MAX_EXAMPLE_CHARS = 1_000

_HOLDOUT_MODULUS = 4
_BATCH_SIZE_PER_CLASS = 16
# Logits are clipped to this range and binned at this width, so calibration collects a few thousand rows at most.
_LOGIT_BIN_WIDTH = 0.05
_LOGIT_RANGE = 50.0
# Alphabets of common key encodings: hex, base32, base62 and base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.ascii_uppercase + "234567",
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
)


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier consisting of a network, its Platt scaling parameters and a probability threshold."""

    network: CharacterNetwork
    slope: float
    intercept: float
    threshold: float

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        min_recall: float = MIN_RECALL,
        max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
        max_example_chars: int = MAX_EXAMPLE_CHARS,
        seed: int = 0,
    ) -> Self | None:
        """Fit the model on findings with ``before``, ``value``, ``after`` and ``is_secret`` columns.

        A quarter of the values are held out. The network is trained on a sample of the rest, capped by example count
        and length; calibration and threshold selection use the full holdout set. The threshold is 0.5, or lower if
        needed to reach ``min_recall`` on the holdout set.

        Findings are deduplicated, and those without a label or a value are ignored. Returns None unless the training
        and holdout sets each contain both classes.
        """
        if not 0 < min_recall <= 1:
            raise ValueError("min_recall must be above 0 and at most 1")
        labelled = findings.select(
            *(sanitized_text(name).alias(name) for name in Snippet._fields), "is_secret"
        )
        examples = checkpoint(
            labelled.filter("is_secret IS NOT NULL AND value != ''").distinct()
        )
        is_holdout = pmod(xxhash64("value", lit(seed)), lit(_HOLDOUT_MODULUS)) == 0
        is_short = length(concat(*Snippet._fields)) <= max_example_chars

        def sample_class(is_secret: bool) -> list[Snippet]:
            subset = examples.filter(
                ~is_holdout & is_short & (col("is_secret") == is_secret)
            ).select(*Snippet._fields)
            sampled = subset.orderBy(xxhash64(*Snippet._fields)).limit(
                max_examples_per_class
            )
            return [Snippet(*row) for row in sampled.collect()]

        positives = sample_class(True)
        negatives = sample_class(False)
        rng = Random(seed)
        if not (positives and negatives):
            return None
        network = CharacterNetwork.train(
            lambda: _sample_batch(positives, negatives, rng), seed
        )

        logits, is_secret, counts = _logit_counts(examples.filter(is_holdout), network)
        if is_secret.all() or not is_secret.any():
            return None
        slope, intercept = fit_platt_scaling(logits, is_secret, counts)
        logit_threshold = threshold_at_recall(
            logits[is_secret], counts[is_secret], min_recall
        )
        return cls(
            network,
            slope,
            intercept,
            min(0.5, float(sigmoid(slope * logit_threshold + intercept))),
        )

    def probabilities(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the calibrated probability that each snippet is a secret."""
        return sigmoid(
            self.slope * self.network.logits(snippets).clip(-_LOGIT_RANGE, _LOGIT_RANGE)
            + self.intercept
        )


def fit_platt_scaling(
    logits: np.ndarray, is_secret: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a positive slope and an intercept to calibrate the logits, using smoothed targets (Platt, 1999)."""
    n_positives = counts[is_secret].sum()
    n_negatives = counts[~is_secret].sum()
    targets = np.where(
        is_secret, (n_positives + 1) / (n_positives + 2), 1 / (n_negatives + 2)
    )
    design = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (counts * predicted * (1 - predicted))[:, None]
        ) + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design.T @ (counts * (predicted - targets))
        )
    return max(float(coefficients[0]), 1e-6), float(coefficients[1])


def threshold_at_recall(
    scores: np.ndarray, counts: np.ndarray, min_recall: float
) -> float:
    """Return the highest threshold that achieves ``min_recall``, given the scores and counts of positive examples."""
    desc_order = np.argsort(-scores)
    return float(
        scores[desc_order][
            np.searchsorted(np.cumsum(counts[desc_order]), min_recall * counts.sum())
        ]
    )


def _logit_counts(
    findings: DataFrame, network: CharacterNetwork
) -> tuple[np.ndarray, ...]:
    """Count findings by logit bin and label. Logits are rounded down, which can only increase recall."""

    @arrow_udf("double")
    def logit_udf(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        logits = network.logits(
            list(map(Snippet, before.to_pylist(), value.to_pylist(), after.to_pylist()))
        )
        return pa.array(
            np.floor(logits.clip(-_LOGIT_RANGE, _LOGIT_RANGE) / _LOGIT_BIN_WIDTH)
            * _LOGIT_BIN_WIDTH
        )

    grouped = findings.select(
        logit_udf(*Snippet._fields).alias("logit"), "is_secret"
    ).groupBy("logit", "is_secret")
    table = (
        grouped.count()
        .toArrow()
        .sort_by([("logit", "ascending"), ("is_secret", "ascending")])
    )
    return tuple(values.to_numpy() for values in table.columns)


def _sample_batch(
    positives: list[Snippet], negatives: list[Snippet], rng: Random
) -> tuple[list[Snippet], np.ndarray]:
    """Sample a class-balanced batch, augmenting about half of it so the network does not overfit to known formats.

    Augmentation treats a random key as a secret in any context, and an identifier built from words as benign.
    """
    batch = []
    for _ in range(_BATCH_SIZE_PER_CLASS):
        secret = rng.choice(positives)
        benign = rng.choice(negatives)
        if rng.random() < 0.5:
            key = "".join(
                rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48))
            )
            secret = rng.choice([secret, benign])._replace(value=key)
            benign = benign._replace(
                value=_to_identifier(f"{benign.before} {benign.after}", rng)
                or benign.value
            )
        batch += [secret, benign]
    return batch, np.tile([1.0, 0.0], _BATCH_SIZE_PER_CLASS)


def _to_identifier(text: str, rng: Random) -> str:
    """Build a randomly styled code identifier or path from words in the text."""
    words = map(
        rng.choice([str.lower, str.title, str.title, str.upper]),
        re.findall("[A-Za-z]{3,}", text)[:4],
    )
    name = rng.choice(["", "", "_", "-", ".", "/"]).join(words)
    return name and name + rng.choice(
        ["", str(rng.randrange(100)), str(rng.randrange(1990, 2040))]
    )

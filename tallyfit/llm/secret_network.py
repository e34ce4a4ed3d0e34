"""A small character-level convolutional network that classifies strings as secret or benign.

Bytes are embedded, passed through one convolution with ReLU, and mean-pooled separately over the left context, the
candidate and the right context. A linear layer maps the three pooled vectors to a logit.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple, Self

import numpy as np

from tallyfit.llm.ordinal import sigmoid

_KERNEL_WIDTH = 5
_N_FILTERS = 24
_LEARNED_DIMENSIONS = 4
# The embedding is initialized with indicators for these character classes, so fewer training examples are needed.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    " \t\n",
    "aeiouAEIOU",
)
_BYTES_PER_PASS = 1 << 15
_TRAINING_STEPS = 300
_STEP_SIZE = 0.02


class Snippet(NamedTuple):
    """A candidate value with its left and right context."""

    before: str
    value: str
    after: str


@dataclass(frozen=True)
class CharacterNetwork:
    """Network parameters. Gradients are represented by the same class."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Create a network with randomly initialized parameters."""
        classes = np.array(
            [
                [chr(byte) in chars for chars in _CHARACTER_CLASSES]
                for byte in range(256)
            ],
            float,
        )
        embedding = np.hstack([classes, rng.normal(0, 0.1, (256, _LEARNED_DIMENSIONS))])
        kernel = rng.normal(0, 0.3, (_KERNEL_WIDTH * embedding.shape[1], _N_FILTERS))
        return cls(
            embedding,
            kernel,
            np.zeros(_N_FILTERS),
            rng.normal(0, 0.1, (3, _N_FILTERS)),
            np.zeros(1),
        )

    @classmethod
    def train(
        cls, sample_batch: Callable[[], tuple[Sequence[Snippet], np.ndarray]], seed: int
    ) -> Self:
        """Train a network with Adam and cross-entropy loss on batches of snippets and their labels."""
        network = cls.untrained(np.random.default_rng(seed))
        moments1, moments2 = (
            [np.zeros_like(param) for param in astuple(network)] for _ in range(2)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            gradient = network.gradient(*sample_batch())
            for param, grad, m, v in zip(
                vars(network).values(), vars(gradient).values(), moments1, moments2
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= (
                    _STEP_SIZE
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                )
        return network

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the log-odds that each snippet is a secret. Input is processed in bounded chunks, never truncated."""
        windows, segments, sizes = _encode_snippets(snippets)
        sums = np.zeros(len(sizes))
        for start in range(0, len(segments), _BYTES_PER_PASS):
            chunk = slice(start, start + _BYTES_PER_PASS)
            hidden = self._convolve(windows[chunk])[1]
            sums += np.bincount(
                segments[chunk],
                (hidden * self.output[segments[chunk] % 3]).sum(axis=1),
                len(sizes),
            )
        return (sums / sizes.clip(min=1)).reshape(-1, 3).sum(axis=1) + self.output_bias

    def gradient(self, snippets: Sequence[Snippet], is_secret: np.ndarray) -> Self:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        windows, segments, sizes = _encode_snippets(snippets)
        inputs, hidden = self._convolve(windows)
        grad_logit = (sigmoid(self.logits(snippets)) - is_secret) / len(snippets)
        grad_byte = (grad_logit[segments // 3] / sizes[segments])[:, None]
        grad_hidden = grad_byte * self.output[segments % 3] * (hidden > 0)
        grad_input = (grad_hidden @ self.kernel.T).reshape(windows.size, -1)
        return type(self)(
            embedding=np.column_stack(
                [np.bincount(windows.ravel(), grads, 256) for grads in grad_input.T]
            ),
            kernel=inputs.T @ grad_hidden,
            kernel_bias=grad_hidden.sum(axis=0),
            output=np.eye(3)[segments % 3].T @ (grad_byte * hidden),
            output_bias=grad_logit.sum(keepdims=True),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embedding[windows].reshape(len(windows), len(self.kernel))
        return inputs, np.maximum(inputs @ self.kernel + self.kernel_bias, 0)


def _encode_snippets(
    snippets: Sequence[Snippet],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window around each byte, its segment id (three segments per snippet), and the segment sizes.

    Snippets are separated by zero padding so that no window includes bytes from another snippet.
    """
    encoded = [[part.encode() for part in snippet] for snippet in snippets]
    sizes = np.array([len(part) for parts in encoded for part in parts], np.int64)
    segments = np.repeat(np.arange(len(sizes)), sizes)
    padding = bytes(_KERNEL_WIDTH // 2)
    data = np.frombuffer(
        padding + padding.join(map(b"".join, encoded)) + bytes(_KERNEL_WIDTH), np.uint8
    )
    windows = np.lib.stride_tricks.sliding_window_view(data, _KERNEL_WIDTH)
    return (
        windows[np.arange(len(segments)) + len(padding) * (segments // 3)],
        segments,
        sizes,
    )

"""A bidirectional LSTM over characters with a CRF on top, in NumPy.

It tags the characters of short windows: ``O``, or the begin and the inside of
a span of some kind. All windows of a batch and both directions run side by
side. It is small enough to be trained in seconds on a few thousand windows
and to be sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64
HIDDEN = 16
CLASSES = 130
#: Characters beyond ASCII share one class, and so does the room after a text's end.
OTHER, BLANK = 128, 129

_CLASS_OF = np.arange(129)
_CLASS_OF[65:91] += 32
_BARRED = -1e4


def char_classes(text: str) -> np.ndarray:
    """The class of each code point; upper and lower case are alike."""
    return _CLASS_OF[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), OTHER)]


def tags_of(n_kinds: int) -> int:
    return 1 + 2 * n_kinds


@dataclass
class Tagger:
    """Weights: characters and earlier state to gates, state to tags, tag to next tag."""

    chars: np.ndarray
    state: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.chars, self.state, self.out, self.bias, self.moves]


def new_tagger(n_kinds: int, seed: int = 3) -> Tagger:
    rng = np.random.default_rng(seed)
    tags = tags_of(n_kinds)
    moves = np.zeros((tags, tags), dtype=np.float32)
    for kind in range(n_kinds):
        begin, inside = 1 + 2 * kind, 2 + 2 * kind
        # The inside of a span only follows its own begin or inside.
        moves[:, inside] = _BARRED
        moves[[begin, inside], inside] = 0

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.25, shape).astype(np.float32)

    return Tagger(draw(2, CLASSES, 4 * HIDDEN), draw(2, HIDDEN, 4 * HIDDEN), draw(2, HIDDEN, tags), np.zeros(tags, np.float32), moves)


def _run(model: Tagger, chars: np.ndarray) -> tuple[np.ndarray, dict]:
    """Scores of each tag at each place; ``chars`` is (places, windows)."""
    length, count = chars.shape
    both = np.stack([chars, chars[::-1]])
    gates = np.empty((length, 2, count, 4 * HIDDEN), dtype=np.float32)
    cells = np.zeros((length + 1, 2, count, HIDDEN), dtype=np.float32)
    states = np.zeros((length + 1, 2, count, HIDDEN), dtype=np.float32)
    bent = np.empty((length, 2, count, HIDDEN), dtype=np.float32)
    for t in range(length):
        z = np.matmul(states[t], model.state)
        z[0] += model.chars[0][both[0, t]]
        z[1] += model.chars[1][both[1, t]]
        # Three sigmoid gates (in, keep, out) from the same tanh as the candidate.
        z[..., : 3 * HIDDEN] *= 0.5
        np.tanh(z, out=z)
        z[..., : 3 * HIDDEN] = z[..., : 3 * HIDDEN] * 0.5 + 0.5
        gates[t] = z
        enter, keep, leave, new = np.split(z, 4, axis=-1)
        cells[t + 1] = keep * cells[t] + enter * new
        bent[t] = np.tanh(cells[t + 1])
        states[t + 1] = leave * bent[t]
    scores = states[1:, 0] @ model.out[0] + states[:0:-1, 1] @ model.out[1] + model.bias
    return scores, {"both": both, "gates": gates, "cells": cells, "states": states, "bent": bent}


def _crf_gradient(model: Tagger, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus given tags and moves, per window."""
    length, count, n_tags = scores.shape
    moves = np.exp(model.moves.astype(np.float64))
    local = np.exp((scores - scores.max(axis=2, keepdims=True)).astype(np.float64))
    ahead, back = np.empty_like(local), np.ones_like(local)
    sums = np.empty((length, count, 1))
    for t in range(length):
        reached = local[t] * (ahead[t - 1] @ moves if t else 1.0)
        sums[t] = reached.sum(axis=1, keepdims=True)
        ahead[t] = reached / sums[t]
    for t in range(length - 2, -1, -1):
        back[t] = (local[t + 1] * back[t + 1]) @ moves.T / sums[t + 1]
    each = ahead * back
    steps = np.einsum("tbi,tbj->ij", ahead[:-1], local[1:] * back[1:] / sums[1:]) * moves
    np.subtract.at(steps, (tags[:-1].ravel(), tags[1:].ravel()), 1.0)
    given = np.zeros_like(each)
    np.put_along_axis(given, tags[..., None], 1.0, axis=2)
    return ((each - given) / count).astype(np.float32), (steps / count).astype(np.float32)


def _gradients(model: Tagger, chars: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    scores, kept = _run(model, chars)
    d_scores, d_moves = _crf_gradient(model, scores, tags)
    length, count = chars.shape
    states, gates, cells, bent = kept["states"], kept["gates"], kept["cells"], kept["bent"]
    d_out = np.stack([np.einsum("tbh,tbk->hk", states[1:, 0], d_scores), np.einsum("tbh,tbk->hk", states[:0:-1, 1], d_scores)])
    from_scores = np.stack([d_scores @ model.out[0].T, d_scores[::-1] @ model.out[1].T], axis=1)
    d_state, d_cell = np.zeros((2, 2, count, HIDDEN), dtype=np.float32)
    d_gates = np.empty_like(gates)
    for t in range(length - 1, -1, -1):
        enter, keep, leave, new = np.split(gates[t], 4, axis=-1)
        d_state = d_state + from_scores[t]
        d_cell = d_cell + d_state * leave * (1 - bent[t] ** 2)
        d_gates[t] = np.concatenate(
            [
                d_cell * new * enter * (1 - enter),
                d_cell * cells[t] * keep * (1 - keep),
                d_state * bent[t] * leave * (1 - leave),
                d_cell * enter * (1 - new**2),
            ],
            axis=-1,
        )
        d_state = np.matmul(d_gates[t], model.state.transpose(0, 2, 1))
        d_cell = d_cell * keep
    d_weights = np.einsum("tdbh,tdbg->dhg", states[:-1], d_gates, optimize=True)
    seen = np.zeros((2, CLASSES, length * count), dtype=np.float32)
    for d in range(2):
        seen[d, kept["both"][d].ravel(), np.arange(length * count)] = 1
    d_chars = np.matmul(seen, d_gates.transpose(1, 0, 2, 3).reshape(2, length * count, -1))
    return [d_chars, d_weights, d_out, d_scores.sum(axis=(0, 1)), d_moves]


def train(chars: np.ndarray, tags: np.ndarray, n_kinds: int, steps: int = 240, batch: int = 128, rate: float = 0.02, seed: int = 3) -> Tagger:
    """Fit to labelled windows, both (windows, ``WINDOW``), with Adam and a falling rate.

    The number of steps is the same however many windows there are.
    """
    model = new_tagger(n_kinds, seed)
    rng = np.random.default_rng(seed)
    first = [np.zeros_like(w) for w in model.weights]
    second = [np.zeros_like(w) for w in model.weights]
    order = np.concatenate([rng.permutation(len(chars)) for _ in range(-(-steps * batch // len(chars)))])
    for step in range(1, steps + 1):
        picked = order[(step - 1) * batch : step * batch]
        pace = rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for w, g, m, v in zip(model.weights, _gradients(model, chars[picked].T, tags[picked].T), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= pace * m / (np.sqrt(v) + 1e-8)
    return model


def decode(model: Tagger, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best tags of each window, and how far each beats ``O`` at its place."""
    scores, _ = _run(model, np.ascontiguousarray(chars.T))
    length, count, _ = scores.shape
    best = scores[0]
    came = np.zeros(scores.shape, dtype=np.int8)
    for t in range(1, length):
        ways = best[:, :, None] + model.moves
        came[t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[t]
    tags = np.empty((count, length), dtype=np.int64)
    tags[:, -1] = best.argmax(axis=1)
    every = np.arange(count)
    for t in range(length - 1, 0, -1):
        tags[:, t - 1] = came[t, every, tags[:, t]]
    lead = np.take_along_axis(scores.transpose(1, 0, 2), tags[..., None], axis=2)[..., 0] - scores[:, :, 0].T
    return tags, lead

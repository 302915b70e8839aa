"""A small gated recurrent language model in NumPy.

The next token is predicted in two steps, first its class and then the token
within the class, so no step needs a softmax over the whole vocabulary.  Many
texts run side by side, and where one ends the next begins; a text's state starts
at zero and is carried from window to window to its end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np

CLASSES, PER_CLASS = 32, 32
VOCABULARY = CLASSES * PER_CLASS
HIDDEN = 24
WINDOW = 16
STEPS = 100
RATE = 0.01
FLUSH = 65_536

Weights = dict[str, np.ndarray]


def new_weights(counts: np.ndarray, seed: int = 1) -> Weights:
    """Random weights, with biases that start the outputs at the tokens' shares."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(HIDDEN)).astype(np.float32)
    n = (counts + 1.0).reshape(CLASSES, PER_CLASS)
    return {
        "embed": draw(VOCABULARY + 1, HIDDEN), "w": draw(HIDDEN, 3 * HIDDEN), "u": draw(HIDDEN, 3 * HIDDEN),
        "b": np.zeros(3 * HIDDEN, np.float32),
        "c": draw(HIDDEN, CLASSES) * 0.1, "c0": np.log(n.sum(1) / n.sum()).astype(np.float32),
        "i": draw(CLASSES, HIDDEN, PER_CLASS) * 0.1, "i0": np.log(n / n.sum(1, keepdims=True)).astype(np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _inputs(p: Weights) -> np.ndarray:
    """What each token that is read adds to the gates."""
    return p["embed"] @ p["w"] + p["b"]


def _step(p: Weights, gx: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after reading tokens with the inputs ``gx``, and what its gradient needs."""
    gh = h @ p["u"]
    gates = _sigmoid(gx[:, : 2 * HIDDEN] + gh[:, : 2 * HIDDEN])
    z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
    n = np.tanh(gx[:, 2 * HIDDEN :] + r * gh[:, 2 * HIDDEN :])
    return n + z * (h - n), h, z, r, n, gh[:, 2 * HIDDEN :]


def _log_chance(x: np.ndarray, of: np.ndarray, gradient: bool) -> np.ndarray:
    """Log of the softmax of each column at its place ``of``; with ``gradient``, ``x`` becomes the softmax itself, less 1 at that place."""
    at = of * x.shape[1] + np.arange(x.shape[1])
    x -= x.max(axis=0)
    found = x.ravel()[at]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    if gradient:
        x /= total
        x.ravel()[at] -= 1
    return found - np.log(total)


def _outputs(p: Weights, states: np.ndarray, targets: np.ndarray, grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each target, and with ``grads`` the gradient by state; adds those of the outputs.

    Outputs have a column for each state: NumPy is far faster at adding up whole
    rows than the few values of each state.
    """
    kind, place = targets // PER_CLASS, targets % PER_CLASS
    of_class = p["c"].T @ states.T
    of_class += p["c0"][:, None]
    found, back = _log_chance(of_class, kind, grads is not None), states
    if grads is not None:
        grads["c"] += (of_class @ states).T
        grads["c0"] += of_class.sum(1)
        back = of_class.T @ p["c"].T
    order = np.argsort(kind.astype(np.int8), kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(CLASSES + 1))
    slices = [(k, slice(bounds[k], bounds[k + 1])) for k in np.flatnonzero(np.diff(bounds))]
    own, place = states[order], place[order]
    inside = np.empty((PER_CLASS, len(targets)), np.float32)
    for k, part in slices:
        inside[:, part] = p["i"][k].T @ own[part].T
        inside[:, part] += p["i0"][k][:, None]
    found[order] += _log_chance(inside, place, grads is not None)
    if grads is not None:
        inner = np.empty_like(own)
        for k, part in slices:
            grads["i"][k] += (inside[:, part] @ own[part]).T
            grads["i0"][k] += inside[:, part].sum(1)
            np.matmul(inside[:, part].T, p["i"][k].T, out=inner[part])
        back[order] += inner
    return found, back


class Lanes:
    """Texts one after the other, in mixed order, in ``width`` lanes of about the same length, longest lanes first.

    Of step t, the first ``active[t]`` lanes have a token, ``tokens[t]``, the
    token ``before[t]`` it (``VOCABULARY`` at a text's start), and the number of
    its text, ``text[t]``.
    """

    def __init__(self, texts: list[np.ndarray], width: int):
        lanes = [(0, i, []) for i in range(min(width, len(texts)))]
        for i in sorted((i for i, t in enumerate(texts) if len(t)), key=lambda i: -len(texts[i])):
            length, lane, own = lanes[0]
            own.append(i)
            heapq.heapreplace(lanes, (length + len(texts[i]), lane, own))
        lanes = sorted((lane for lane in lanes if lane[0]), key=lambda lane: -lane[0])
        lengths = np.array([length for length, *_ in lanes], dtype=np.int64)
        shape = (len(lanes), int(lengths.max(initial=0)))
        tokens, before, text = np.zeros(shape, np.int16), np.zeros(shape, np.int16), np.zeros(shape, np.int32)
        shuffle = np.random.default_rng(2).permutation
        for k, (length, _, own) in enumerate(lanes):
            own = shuffle(own)
            tokens[k, :length] = np.concatenate([texts[i] for i in own])
            before[k, 1:] = tokens[k, :-1]
            sizes = [len(texts[i]) for i in own]
            before[k, np.cumsum([0, *sizes[:-1]])] = VOCABULARY
            text[k, :length] = np.repeat(own, sizes)
        self.tokens, self.before, self.text = (np.ascontiguousarray(x.T) for x in (tokens, before, text))
        self.active = np.searchsorted(-lengths, -np.arange(shape[1]), side="left")

    def joined(self, of: np.ndarray, start: int, end: int) -> np.ndarray:
        """The values of all active lanes in the steps from ``start`` to ``end``."""
        return np.concatenate([of[t, : self.active[t]] for t in range(start, end)])

    def read(self, p: Weights, inputs: np.ndarray, h: np.ndarray, t: int) -> tuple[np.ndarray, ...]:
        """:func:`_step` at t; a text starts from a state of zero."""
        seen = self.before[t, : self.active[t]]
        return _step(p, inputs[seen], h[: len(seen)] * (seen != VOCABULARY)[:, None])


def score(p: Weights, texts: list[np.ndarray], width: int = 512) -> np.ndarray:
    """Natural-log probability of each whole text, its end included as its last token."""
    total, lanes = np.zeros(len(texts)), Lanes(texts, width)
    h, inputs = np.zeros((width, HIDDEN), np.float32), _inputs(p)
    states, start = [], 0
    for t in range(len(lanes.active)):
        h = lanes.read(p, inputs, h, t)[0]
        states.append(h)
        if len(states) * width >= FLUSH or t == len(lanes.active) - 1:
            found, _ = _outputs(p, np.concatenate(states), lanes.joined(lanes.tokens, start, t + 1).astype(np.int64))
            total += np.bincount(lanes.joined(lanes.text, start, t + 1), found, minlength=len(texts))
            states, start = [], t + 1
    return total


def train(p: Weights, batches: Iterable[list[np.ndarray]], width: int = 256, rate: float = RATE) -> Weights:
    """One pass of truncated backpropagation over all batches of texts, with Adam steps.

    Only one batch is held at a time.  Where few lanes are left, several windows
    make up a step, so that no step follows only a few words.  A batch with little
    text is dealt into fewer lanes, for about ``STEPS`` steps.
    """
    p = {k: v.copy() for k, v in p.items()}
    zeros = lambda: {k: np.zeros_like(v) for k, v in p.items()}
    first, second, held = zeros(), zeros(), zeros()
    steps = n = 0

    def step() -> None:
        for k, total in held.items():
            mean = np.clip(total / n, -1, 1)
            first[k] += 0.1 * (mean - first[k])
            second[k] += 0.01 * (mean * mean - second[k])
            p[k] -= rate * (first[k] / (1 - 0.9**steps)) / (np.sqrt(second[k] / (1 - 0.99**steps)) + 1e-6)

    for texts in batches:
        lanes = Lanes(texts, min(width, max(4, sum(map(len, texts)) // (WINDOW * STEPS))))
        for grads, more in _gradients(p, lanes):
            n += more
            for k, total in grads.items():
                held[k] += total
            if 2 * n >= lanes.tokens.shape[1] * WINDOW:
                steps += 1
                step()
                held, n = zeros(), 0
    if n:
        steps += 1
        step()
    return p


def _gradients(p: Weights, lanes: Lanes) -> Iterator[tuple[Weights, int]]:
    """Each window's summed gradients and number of tokens; ``p`` may change between windows."""
    h = np.zeros((lanes.tokens.shape[1], HIDDEN), np.float32)
    for start in range(0, len(lanes.active), WINDOW):
        end = min(start + WINDOW, len(lanes.active))
        inputs, trail, states = _inputs(p), [], []
        for t in range(start, end):
            h, *kept = lanes.read(p, inputs, h, t)
            trail.append(kept)
            states.append(h)
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        _, back = _outputs(p, np.concatenate(states), lanes.joined(lanes.tokens, start, end).astype(np.int64), grads)
        old, z, r, new, gn = (np.concatenate(x) for x in zip(*trail, strict=True))
        seen = lanes.joined(lanes.before, start, end)
        # What a state's gradient is multiplied by on its way to the gates.
        to_new = (1 - z) * (1 - new * new)
        gates = np.stack([(old - new) * z * (1 - z), to_new * gn * r * (1 - r), to_new * r], axis=1)
        carried, later, at = (seen != VOCABULARY)[:, None], np.zeros((0, HIDDEN), np.float32), len(back)
        for kept in reversed(trail):
            part = slice(at - len(kept[0]), at)
            at = part.start
            d = back[part]
            d[: len(later)] += later
            gates[part] *= d[:, None]
            later = (d * z[part] + gates[part].reshape(len(d), -1) @ p["u"].T) * carried[part]
        dh = gates.reshape(len(back), -1)
        grads["u"] += old.T @ dh
        dh[:, 2 * HIDDEN :] = back * to_new
        order = np.argsort(seen, kind="stable")
        own, begins = np.unique(seen[order], return_index=True)
        by_token = np.add.reduceat(dh[order], begins, axis=0)
        grads["w"] += p["embed"][own].T @ by_token
        grads["b"] += by_token.sum(0)
        grads["embed"][own] += by_token @ p["w"].T
        yield grads, len(back)

"""Labels for every character of short texts: a two-way LSTM under a conditional random field.

The LSTM reads a window forwards and backwards and rates each label at each character; the
field's transitions decide which labels may follow each other. Both are trained together by
gradient descent on labelled windows, in numpy.
"""

from __future__ import annotations

import numpy as np

#: Characters are told apart below this code only; case and the value of digits are ignored.
CODES = 128
_FOLD = np.arange(CODES)
_FOLD[65:91] += 32
_FOLD[48:58] = 48


def fold(codes: np.ndarray) -> np.ndarray:
    """Character codes as the tagger sees them."""
    return _FOLD[np.minimum(codes, CODES - 1)]


def new_model(kinds: int, hidden: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Random weights for ``kinds`` kinds of spans: label 0 is outside, 2i+1 begins and 2i+2 continues kind i."""
    draw, labels = np.random.default_rng(seed), 2 * kinds + 1
    shapes = {"input": (2, CODES, 4 * hidden), "hidden": (2, hidden, 4 * hidden), "output": (2 * hidden, labels)}
    model = {name: draw.normal(0, 0.3 / np.sqrt(shape[-2] if name != "input" else 4), shape) for name, shape in shapes.items()}
    model |= {"bias": np.zeros(labels), "moves": np.zeros((labels, labels))}
    model["bias"][0] = 1.0
    model["input"][:, :, hidden : 2 * hidden] += 0.5  # remember by default
    return {name: weights.astype(np.float32) for name, weights in model.items()}


def _allowed(labels: int) -> np.ndarray:
    """Which label may follow which: a span continues only what began."""
    after = np.ones((labels, labels), np.float32)
    for inside in range(2, labels, 2):
        after[:, inside] = 0
        after[inside - 1 : inside + 1, inside] = 1
    return after


def _ratings(model: dict, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Ratings of all labels, (character, window, label), and what the way back needs."""
    size = model["hidden"].shape[1]
    both = np.stack([windows.T, windows.T[::-1]])
    fed = np.stack([model["input"][way][both[way]] for way in range(2)], 1)
    steps, _, n, _ = fed.shape
    state = np.zeros((steps + 1, 2, n, size), np.float32)
    memory, gates = state.copy(), np.empty_like(fed)
    for t in range(steps):
        a = np.tanh(fed[t] + state[t] @ model["hidden"], out=gates[t])
        opening = (a[..., : 3 * size] + 1) / 2
        memory[t + 1] = opening[..., size : 2 * size] * memory[t] + opening[..., :size] * a[..., 3 * size :]
        state[t + 1] = opening[..., 2 * size :] * np.tanh(memory[t + 1])
    read = np.concatenate([state[1:, 0], state[:0:-1, 1]], -1)
    return read @ model["output"] + model["bias"], (both, state, memory, gates, read)


def _chances(model: dict, ratings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each label's probability at each character, and the expected number of each move from label to label."""
    follow = np.exp(model["moves"]) * _allowed(ratings.shape[2])
    weight = np.exp(ratings - ratings.max(-1, keepdims=True))
    ahead, behind = np.empty_like(weight), np.ones_like(weight)
    first = np.ones(weight.shape[2], np.float32)
    first[2::2] = 0
    ahead[0] = weight[0] * first
    for t in range(1, len(weight)):
        ahead[t] = (ahead[t - 1] @ follow) * weight[t]
        ahead[t] /= ahead[t].sum(-1, keepdims=True)
        back = -t - 1
        behind[back] = (behind[back + 1] * weight[back + 1]) @ follow.T
        behind[back] /= behind[back].sum(-1, keepdims=True)
    chances = ahead * behind
    chances /= chances.sum(-1, keepdims=True)
    after = weight[1:] * behind[1:]
    after /= ((ahead[:-1] @ follow) * after).sum(-1, keepdims=True)
    return chances, np.einsum("tni,tnj->ij", ahead[:-1], after) * follow


def _gradients(model: dict, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """How the error on labelled windows changes with every weight."""
    ratings, (both, state, memory, gates, read) = _ratings(model, windows)
    chances, moves = _chances(model, ratings)
    size, labels = state.shape[-1], labels.T
    off = chances
    np.put_along_axis(off, labels[..., None], np.take_along_axis(off, labels[..., None], -1) - 1, -1)
    np.subtract.at(moves, (labels[:-1].ravel(), labels[1:].ravel()), 1)
    out = {"bias": off.sum((0, 1)), "output": np.einsum("tnh,tnl->hl", read, off), "moves": moves}
    from_read = off @ model["output"].T
    arriving = np.stack([from_read[..., :size], from_read[::-1, :, size:]], 1)
    carried = held = np.zeros_like(state[0])
    change = np.empty_like(gates)
    for t in range(len(gates) - 1, -1, -1):
        a, now = gates[t], np.tanh(memory[t + 1])
        opening = (a[..., : 3 * size] + 1) / 2
        pull = arriving[t] + carried
        held = held + pull * opening[..., 2 * size :] * (1 - now**2)
        change[t, ..., :size] = held * a[..., 3 * size :] / 2
        change[t, ..., size : 2 * size] = held * memory[t] / 2
        change[t, ..., 2 * size : 3 * size] = pull * now / 2
        change[t, ..., 3 * size :] = held * opening[..., :size]
        change[t] *= 1 - a**2
        held = held * opening[..., size : 2 * size]
        carried = change[t] @ model["hidden"].transpose(0, 2, 1)
    ways = [(change[:, way].reshape(-1, 4 * size), both[way].ravel(), state[:-1, way].reshape(-1, size)) for way in range(2)]
    out["hidden"] = np.stack([before.T @ moved for moved, _, before in ways])
    out["input"] = np.stack([np.eye(CODES, dtype=np.float32)[:, codes] @ moved for moved, codes, _ in ways])
    return out


def train(
    windows: np.ndarray, labels: np.ndarray, kinds: int, hidden: int = 24, epochs: int = 8, batch: int = 32, rate: float = 0.1, seed: int = 0
) -> dict[str, np.ndarray]:
    """Fit a tagger to labelled windows (both one row per window) with Adam and a falling step size."""
    model, draw = new_model(kinds, hidden, seed), np.random.default_rng(seed)
    mean, spread = ({name: np.zeros_like(w) for name, w in model.items()} for _ in range(2))
    total, step = epochs * -(-len(windows) // batch), 0
    for _ in range(epochs):
        order = draw.permutation(len(windows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            step += 1
            for name, g in _gradients(model, windows[chosen], labels[chosen]).items():
                g = np.clip(g / len(chosen), -5, 5)
                mean[name] = 0.9 * mean[name] + 0.1 * g
                spread[name] = 0.99 * spread[name] + 0.01 * g**2
                size = rate * (1 - step / (total + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                model[name] -= (size * mean[name] / (np.sqrt(spread[name]) + 1e-6)).astype(np.float32)
    return model


def decode(model: dict[str, np.ndarray], windows: np.ndarray) -> list[list[tuple[int, int, int, float]]]:
    """The spans on each window's best path: start, end, kind and the least probability of a label in it."""
    ratings, _ = _ratings(model, windows)
    steps, n, labels = ratings.shape
    with np.errstate(divide="ignore"):
        moves = model["moves"] + np.log(_allowed(labels))
    best, came = ratings[0].T.copy(), np.zeros((steps, labels, n), np.int8)
    best[2::2] = -np.inf
    for t in range(1, steps):
        reach = best[:, None] + moves[:, :, None]
        came[t] = reach.argmax(0)
        best = reach.max(0) + ratings[t].T
    path = np.zeros((steps, n), np.int8)
    path[-1] = best.argmax(0)
    for t in range(steps - 1, 0, -1):
        path[t - 1] = came[t, path[t], np.arange(n)]
    found: list[list[tuple[int, int, int, float]]] = [[] for _ in range(n)]
    used = np.flatnonzero(path.any(0))
    if len(used):
        chances, _ = _chances(model, ratings[:, used])
        sure = np.take_along_axis(chances, path[:, used, None].astype(np.int64), -1)[..., 0]
        for column, window in enumerate(used):
            line = path[:, window]
            for start in np.flatnonzero(line % 2 == 1):
                end = start + 1
                while end < steps and line[end] == line[start] + 1:
                    end += 1
                found[window].append((int(start), int(end), int(line[start]) // 2, float(sure[start:end, column].min())))
    return found

"""Right singular vectors and singular values of a small square matrix, accurately.

Householder reflections make the matrix bidiagonal, the shifted qd algorithm (dqds) finds the
squared singular values without ever forming the squared matrix, and twisted factorisations give
each value's vector in linear time. Small singular values keep their relative accuracy.
See Fernando and Parlett, "Accurate singular values and differential qd algorithms" (1994).
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Values closer than this, relative to the largest, get their vectors made orthogonal to each other.
CLUSTER = 1e-6


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector ``v`` for which ``x - 2 v (v.x)`` is zero but for its first entry."""
    v = x.astype(float).copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor ``p`` with ``a = q @ bidiagonal @ p.T`` for some orthogonal ``q``."""
    a, n = np.array(a, float), len(a)
    p = np.eye(n)
    for i in range(n):
        v = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 2 < n:
            v = _reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            p[:, i + 1 :] -= 2 * np.outer(p[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), p


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One shifted qd step: the new ``q`` and ``e``, and the differences ``d`` on the way."""
    d, ds, new_q, new_e = q[0] - shift, [], [], []
    for i, off in enumerate(e):
        ds.append(d)
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[i]
        new_e.append(off * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*ds, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix by dqds, falling."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    # A floor far below rounding keeps exact zeros from dividing.
    q = np.maximum((diagonal / scale) ** 2, EPS**4).tolist()
    blocks, found = [(q, ((above / scale) ** 2).tolist(), 0.0)], []
    while blocks:
        q, e, moved = blocks.pop()
        cut = next((i for i, x in enumerate(e) if x <= (10 * EPS) ** 2 * (moved + min(q[i], q[i + 1]))), None)
        if len(q) == 1:
            found.append(moved + q[0])
        elif cut is not None:
            blocks += [(q[: cut + 1], e[:cut], moved), (q[cut + 1 :], e[cut + 1 :], moved)]
        else:
            q, e, d = _transform(q, e, 0.0)
            # The sum of 1/d is the trace of the inverse, so its inverse never exceeds the smallest value left.
            _, _, d = _transform(q, e, 0.0)
            shift = 1 / sum(1 / x for x in d) * (1 - 4 * len(q) * EPS)
            while min((step := _transform(q, e, shift))[2]) < 0:
                shift = shift / 2 if shift > EPS * moved else 0.0
            blocks.append((step[0], step[1], moved + shift))
    return np.sort(found)[::-1] * scale**2


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float, before: list[np.ndarray]) -> np.ndarray:
    """Unit vector of ``value`` for the bidiagonal's squared matrix, orthogonal to the vectors ``before`` it in a cluster.

    The squared matrix less ``value`` is factorised from the top and from the bottom; the two
    halves meet at the row with the smallest remainder, from where the vector is solved both ways.
    """
    n, tiny = len(diagonal), EPS**2 * max((diagonal**2).max(), (above**2).max(initial=0))
    main = diagonal**2
    main[1:] += above**2
    off = diagonal[:-1] * above
    down, up = np.empty(n), np.empty(n)
    down[0], up[-1] = main[0] - value, main[-1] - value
    solid = lambda x: x if abs(x) > tiny else tiny
    for i in range(1, n):
        down[i] = main[i] - value - off[i - 1] ** 2 / solid(down[i - 1])
    for i in range(n - 2, -1, -1):
        up[i] = main[i] - value - off[i] ** 2 / solid(up[i + 1])
    rest = np.abs(down + up - (main - value))
    for at in np.argsort(rest, kind="stable"):
        z = np.zeros(n)
        z[at] = 1.0
        for i in range(at - 1, -1, -1):
            z[i] = -off[i] * z[i + 1] / solid(down[i])
        for i in range(at + 1, n):
            z[i] = -off[i - 1] * z[i - 1] / solid(up[i])
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in before:
                z -= (other @ z) * other
        size = np.linalg.norm(z)
        if size > 0.1 / np.sqrt(n):
            return z / size
    raise ArithmeticError("no further vector for a repeated singular value")


def right_singular_vectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``a``, falling, and the unit right singular vectors of the first ``k`` as columns.

    Values that are zero but for rounding have no vector.
    """
    diagonal, above, p = bidiagonalise(a)
    squares = squared_singular_values(diagonal, above)
    vectors: list[np.ndarray] = []
    for i in range(min(k, int((squares > (len(a) * EPS) ** 2 * squares[0]).sum()))):
        near = [v for v, s in zip(vectors, squares) if s - squares[i] <= CLUSTER * squares[0]]
        vectors.append(_twisted(diagonal, above, squares[i], near))
    return squares, p @ np.array(vectors).reshape(-1, len(a)).T

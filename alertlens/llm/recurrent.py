"""A small bidirectional gated recurrent network with attention pooling, in NumPy."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(inputs: int, hidden: int, seed: int = 0) -> Parameters:
    """Random weights: per direction gates for update, reset and candidate; then attention and output."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    out = {"attend": draw(2 * hidden, hidden), "attend_v": draw(hidden), "out": draw(2 * hidden), "out_b": np.zeros(1, np.float32)}
    for d in "fb":
        out |= {f"x_{d}": draw(inputs, 3 * hidden), f"h_{d}": draw(hidden, 3 * hidden), f"bias_{d}": np.zeros(3 * hidden, np.float32)}
    return out


def projected(p: Parameters, vectors: np.ndarray) -> np.ndarray:
    """The part of all gates that depends on the input alone, for both directions."""
    return np.concatenate([vectors @ p[f"x_{d}"] + p[f"bias_{d}"] for d in "fb"], axis=1)


def _run(p: Parameters, gates: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
    """States of one direction for gates (steps, windows, 3 * hidden)."""
    steps, n, wide = gates.shape
    hidden = wide // 3
    states, h = np.empty((steps, n, hidden), np.float32), np.zeros((n, hidden), np.float32)
    u_zr, u_c = p[f"h_{d}"][:, : 2 * hidden], p[f"h_{d}"][:, 2 * hidden :]
    for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
        zr = _sigmoid(gates[t, :, : 2 * hidden] + h @ u_zr)
        z, r = zr[:, :hidden], zr[:, hidden:]
        c = np.tanh(gates[t, :, 2 * hidden :] + (r * h) @ u_c)
        if keep is not None:
            keep.append((t, h, z, r, c))
        h = h + z * (c - h)
        states[t] = h
    return states


def _pooled(p: Parameters, states: np.ndarray, there: np.ndarray) -> tuple:
    """Attention over the steps that hold a word; windows without words pool to zero."""
    energy = np.tanh(states @ p["attend"])
    scores = np.where(there, energy @ p["attend_v"], -1e9)
    weights = np.exp(scores - scores.max(axis=0)) * there
    weights /= np.maximum(weights.sum(axis=0), 1e-9)
    return np.einsum("tn,tnh->nh", weights, states), weights, energy


def logits(p: Parameters, gates: np.ndarray, there: np.ndarray) -> np.ndarray:
    """The network's log-odds for windows; ``gates`` (steps, windows, 6 * hidden), ``there`` (steps, windows)."""
    half = gates.shape[2] // 2
    states = np.concatenate([_run(p, gates[:, :, :half], "f"), _run(p, gates[:, :, half:], "b")], axis=2)
    return _pooled(p, states, there)[0] @ p["out"] + p["out_b"][0]


def gradients(p: Parameters, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> tuple[float, Parameters]:
    """Mean logistic loss of windows ``x`` (steps, windows, inputs), and its gradient."""
    steps, n, _ = x.shape
    hidden = len(p["attend_v"])
    kept: dict[str, list] = {"f": [], "b": []}
    states = np.concatenate([_run(p, x @ p[f"x_{d}"] + p[f"bias_{d}"], d, kept[d]) for d in "fb"], axis=2)
    pooled, weights, energy = _pooled(p, states, there)
    out = pooled @ p["out"] + p["out_b"][0]
    loss = float(np.mean(np.logaddexp(0, out) - labels * out))
    error = (_sigmoid(out) - labels).astype(np.float32) / n
    g = {"out": pooled.T @ error, "out_b": error.sum(keepdims=True)}
    d_pooled = error[:, None] * p["out"]
    d_weights = np.einsum("nh,tnh->tn", d_pooled, states)
    d_scores = weights * (d_weights - (weights * d_weights).sum(axis=0))
    d_states = weights[:, :, None] * d_pooled
    g["attend_v"] = np.einsum("tn,tnh->h", d_scores, energy)
    d_energy = d_scores[:, :, None] * p["attend_v"] * (1 - energy**2)
    g["attend"] = np.einsum("tni,tnh->ih", states, d_energy)
    d_states = d_states + d_energy @ p["attend"].T
    for i, d in enumerate("fb"):
        u = p[f"h_{d}"]
        g_x, g_h, g_b = np.zeros_like(p[f"x_{d}"]), np.zeros_like(u), np.zeros(3 * hidden, np.float32)
        d_h = np.zeros((n, hidden), np.float32)
        for t, h, z, r, c in reversed(kept[d]):
            d_h = d_h + d_states[t, :, i * hidden : (i + 1) * hidden]
            d_c = d_h * z * (1 - c**2)
            d_rh = d_c @ u[:, 2 * hidden :].T
            d_zr = np.concatenate([d_h * (c - h) * z * (1 - z), d_rh * h * r * (1 - r)], axis=1)
            d_gates = np.concatenate([d_zr, d_c], axis=1)
            g_x += x[t].T @ d_gates
            g_b += d_gates.sum(axis=0)
            g_h[:, : 2 * hidden] += h.T @ d_zr
            g_h[:, 2 * hidden :] += (r * h).T @ d_c
            d_h = d_h * (1 - z) + d_rh * r + d_zr @ u[:, : 2 * hidden].T
        g |= {f"x_{d}": g_x, f"h_{d}": g_h, f"bias_{d}": g_b}
    return loss, g


def trained(x: np.ndarray, there: np.ndarray, labels: np.ndarray, hidden: int, steps: int = 700, batch: int = 256, rate: float = 0.02, seed: int = 0) -> Parameters:
    """Fit the network to windows ``x`` (windows, steps, inputs) by Adam with a falling rate."""
    rng = np.random.default_rng(seed)
    p = new_parameters(x.shape[2], hidden, seed)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        at = rng.integers(0, len(x), min(batch, len(x)))
        _, g = gradients(p, np.ascontiguousarray(x[at].transpose(1, 0, 2)), there[at].T, labels[at])
        for k in p:
            first[k] = 0.9 * first[k] + 0.1 * g[k]
            second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
            p[k] = (p[k] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)
    return p

"""A small gated recurrent network with attention pooling, in numpy.

Arrays are laid out (steps, features, windows), so that each gate is one contiguous block.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Adam:
    """Adaptive moment steps with weight decay over a dictionary of weights."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, decay: float = 0.0):
        self.weights, self.rate, self.decay, self.steps = weights, rate, decay, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
        for k, g in gradients.items():
            g = g * min(1.0, 5.0 / (norm + 1e-12))
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.999 * self.square[k] + 0.001 * g * g
            mean, square = self.mean[k] / (1 - 0.9 ** self.steps), self.square[k] / (1 - 0.999 ** self.steps)
            move = mean / (np.sqrt(square) + 1e-8) + self.decay * self.weights[k]
            self.weights[k] -= (self.rate * move).astype(self.weights[k].dtype)


class AttentiveGru:
    """A bidirectional gated recurrent layer whose states are pooled by learned attention.

    ``present`` marks real steps; padding leaves a state as it is and gets no attention.
    """

    def __init__(self, inputs: int, hidden: int, seed: int = 0, dtype=np.float32):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(dtype)
        self.hidden, self.weights = hidden, {"attend": draw(hidden, 2 * hidden), "focus": draw(1, hidden),
                                             "out": draw(1, 2 * hidden), "bias": np.zeros(1, dtype)}
        for way in ("f", "b"):
            self.weights |= {f"{way}_in": draw(3 * hidden, inputs), f"{way}_state": draw(3 * hidden, hidden),
                             f"{way}_bias": np.zeros((3 * hidden, 1), dtype)}

    def _run(self, way: str, x: np.ndarray, present: np.ndarray, trace: list | None) -> np.ndarray:
        w_in, w_state, bias = (self.weights[f"{way}_{k}"] for k in ("in", "state", "bias"))
        n, h = self.hidden, np.zeros((self.hidden, x.shape[2]), x.dtype)
        states = np.empty((len(x), n, x.shape[2]), x.dtype)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            given, carried = w_in @ x[t] + bias, w_state @ h
            gates = _sigmoid(given[:2 * n] + carried[:2 * n])
            update, reset = gates[:n] * present[t], gates[n:]
            fresh = np.tanh(given[2 * n:] + reset * carried[2 * n:])
            if trace is not None:
                trace.append((t, h, gates[:n], update, reset, fresh, carried[2 * n:]))
            h = h + update * (fresh - h)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, present: np.ndarray):
        w = self.weights
        hint = np.tanh(w["attend"] @ states)
        focus = (w["focus"] @ hint)[:, 0] + np.where(present, 0, -1e9).astype(states.dtype)
        share = np.exp(focus - focus.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (states * share[:, None]).sum(axis=0)
        return hint, share, pooled, _sigmoid((w["out"] @ pooled)[0] + w["bias"])

    def predict(self, x: np.ndarray, present: np.ndarray) -> np.ndarray:
        """The probability of each window."""
        states = np.concatenate([self._run(way, x, present, None) for way in "fb"], axis=1)
        return self._pool(states, present)[3]

    def gradients(self, x: np.ndarray, present: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over the windows and its gradient for every weight."""
        w, n = self.weights, self.hidden
        traces: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._run(way, x, present, traces[way]) for way in "fb"], axis=1)
        hint, share, pooled, chance = self._pool(states, present)
        loss = -np.log(np.where(label > 0, chance, 1 - chance) + 1e-9).mean()
        d_out = ((chance - label) / len(label)).astype(x.dtype)
        out = {"out": (pooled @ d_out)[None], "bias": d_out.sum(keepdims=True)}
        d_pooled = w["out"].T * d_out
        d_states = share[:, None] * d_pooled
        d_share = (states * d_pooled).sum(axis=1)
        d_focus = share * (d_share - (share * d_share).sum(axis=0))
        out["focus"] = np.einsum("tb,thb->h", d_focus, hint)[None]
        d_hint = w["focus"].T * d_focus[:, None] * (1 - hint * hint)
        out["attend"] = np.einsum("thb,tsb->hs", d_hint, states)
        d_states += w["attend"].T @ d_hint
        for way, part in (("f", d_states[:, :n]), ("b", d_states[:, n:])):
            w_state, d_h = w[f"{way}_state"], np.zeros_like(part[0])
            g_in, g_state, g_bias = (np.zeros_like(w[f"{way}_{k}"]) for k in ("in", "state", "bias"))
            for t, h, gate, update, reset, fresh, carried in reversed(traces[way]):
                d_h = d_h + part[t]
                d_update = d_h * (fresh - h) * present[t] * gate * (1 - gate)
                d_fresh = d_h * update * (1 - fresh * fresh)
                d_reset = d_fresh * carried * reset * (1 - reset)
                given = np.concatenate([d_update, d_reset, d_fresh])
                from_state = np.concatenate([d_update, d_reset, d_fresh * reset])
                g_in += given @ x[t].T
                g_state += from_state @ h.T
                g_bias += given.sum(axis=1, keepdims=True)
                d_h = d_h * (1 - update) + w_state.T @ from_state
            out |= {f"{way}_in": g_in, f"{way}_state": g_state, f"{way}_bias": g_bias}
        return float(loss), out

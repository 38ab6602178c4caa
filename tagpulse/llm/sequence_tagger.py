"""A bidirectional LSTM with a CRF on top, tagging sequences of small symbols, in numpy.

Sequences of one length run side by side; arrays are laid out (steps, features, sequences).
Tag 0 means "nothing here".
"""

from __future__ import annotations

import numpy as np

from tagpulse.llm.recurrent import Adam


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SequenceTagger:
    def __init__(self, symbols: int, tags: int, hidden: int = 8, seed: int = 0, dtype=np.float32, width: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(dtype)
        self.hidden, self.tags = hidden, tags
        self.weights = {"out": draw(tags, 2 * hidden), "bias": np.zeros((tags, 1), dtype), "moves": np.zeros((tags, tags), dtype),
                        "embed": draw(symbols, width).T.copy()}
        for way in ("f", "b"):
            self.weights |= {f"{way}_in": draw(4 * hidden, width), f"{way}_state": draw(4 * hidden, hidden)}

    def _run(self, way: str, inputs: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states per step; ``inputs`` are embedded symbols. A sigmoid is a half-scale tanh, shifted."""
        n, size = self.hidden, inputs.shape[2]
        weights = np.concatenate([self.weights[f"{way}_state"], self.weights[f"{way}_in"]], axis=1)
        weights[:3 * n] *= 0.5
        given = np.zeros((weights.shape[1], size), weights.dtype)  # the last state above the new input
        gates, cell = np.empty((4 * n, size), weights.dtype), np.zeros((n, size), weights.dtype)
        forget, enter, leave, fresh = (gates[k * n:(k + 1) * n] for k in range(4))
        states = np.empty((len(inputs), n, size), weights.dtype)
        for t in range(len(inputs)) if way == "f" else range(len(inputs) - 1, -1, -1):
            given[n:] = inputs[t]
            np.tanh(np.dot(weights, given, out=gates), out=gates)
            kept = cell
            cell = 0.5 * ((forget * cell + cell) + (enter * fresh + fresh))
            shown = np.tanh(cell)
            if trace is not None:
                trace.append((t, given[:n].copy(), kept, np.concatenate([0.5 * gates[:3 * n] + 0.5, fresh]), shown))
            np.multiply(leave + 1, shown, out=states[t])
            states[t] *= 0.5
            given[:n] = states[t]
        return states

    def _embedded(self, x: np.ndarray) -> np.ndarray:
        return self.weights["embed"].take(x, axis=1).transpose(1, 0, 2)

    def _scores(self, states: list[np.ndarray]) -> np.ndarray:
        return self.weights["out"] @ np.concatenate(states, axis=1) + self.weights["bias"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences ``y`` and its gradients."""
        w, n, steps, size = self.weights, self.hidden, len(x), x.shape[1]
        traces: dict[str, list] = {"f": [], "b": []}
        inputs = self._embedded(x)
        states = [self._run(way, inputs, traces[way]) for way in "fb"]
        score, states, d_inputs = self._scores(states), np.concatenate(states, axis=1), np.zeros_like(inputs)
        moves, each = w["moves"][:, :, None], np.arange(size)
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, steps):
            ahead[t] = score[t] + _log_sum(ahead[t - 1][:, None] + moves, 0)
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(moves + (score[t + 1] + behind[t + 1])[None], 1)
        total = _log_sum(ahead[-1], 0)
        d_score = np.exp(ahead + behind - total)
        pairs = np.exp(ahead[:-1, :, None] + moves + (score[1:] + behind[1:])[:, None] - total)
        d_moves = pairs.sum(axis=(0, 3))
        np.subtract.at(d_moves, (y[:-1].ravel(), y[1:].ravel()), 1)
        path = sum(score[t, y[t], each] for t in range(steps)) + w["moves"][y[:-1], y[1:]].sum(axis=0)
        for t in range(steps):
            d_score[t, y[t], each] -= 1
        d_score /= size
        out = {"moves": d_moves / size, "bias": d_score.sum(axis=(0, 2))[:, None],
               "out": np.einsum("tkb,thb->kh", d_score, states)}
        d_states = w["out"].T @ d_score
        for way, part in (("f", d_states[:, :n]), ("b", d_states[:, n:])):
            w_state = w[f"{way}_state"]
            g_in, g_state = np.zeros_like(w[f"{way}_in"]), np.zeros_like(w_state)
            d_h, d_cell = np.zeros_like(part[0]), np.zeros_like(part[0])
            for t, h, kept, gates, shown in reversed(traces[way]):
                forget, enter, leave, fresh = (gates[k * n:(k + 1) * n] for k in range(4))
                d_h = d_h + part[t]
                d_cell = d_cell + d_h * leave * (1 - shown * shown)
                given = np.concatenate([d_cell * kept * forget * (1 - forget), d_cell * fresh * enter * (1 - enter),
                                        d_h * shown * leave * (1 - leave), d_cell * enter * (1 - fresh * fresh)])
                g_state += given @ h.T
                g_in += given @ inputs[t].T
                d_inputs[t] += w[f"{way}_in"].T @ given
                d_h, d_cell = w_state.T @ given, d_cell * forget
            out |= {f"{way}_in": g_in, f"{way}_state": g_state}
        shown = (x.ravel()[:, None] == np.arange(w["embed"].shape[1])).astype(score.dtype)
        out["embed"] = d_inputs.transpose(1, 0, 2).reshape(len(w["embed"]), -1) @ shown
        return float((total - path).mean()), out

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 128, seed: int = 1) -> "SequenceTagger":
        """Learn from sequences ``x`` and their tags ``y``, both (steps, sequences)."""
        rng = np.random.default_rng(seed)
        optimiser = Adam(self.weights, 0.02)
        for k in range(steps):
            part = rng.integers(0, x.shape[1], batch)
            optimiser.rate = 0.02 * (1 - 0.9 * k / steps)
            optimiser.step(self.gradients(x[:, part], y[:, part])[1])
        return self

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags of every sequence that has any: which sequences, and their tags (steps, those)."""
        inputs = self._embedded(x)
        score = self._scores([self._run(way, inputs) for way in "fb"])
        moves = self.weights["moves"]
        # A path that leaves tag 0 for n steps changes at most n + 1 <= 2n moves: below this bound it can't win.
        gain = 2 * (moves.max() - moves[0, 0])
        some = np.flatnonzero((score[:, 1:].max(axis=1) - score[:, 0] + gain > 0).any(axis=0))
        score = score[:, :, some]
        best, back = score[0], np.empty(score.shape, np.uint8)
        for t in range(1, len(score)):
            reach = best[:, None] + moves[:, :, None]
            back[t] = reach.argmax(axis=0)
            best = reach.max(axis=0) + score[t]
        tags, each = np.empty((len(score), len(some)), np.uint8), np.arange(len(some))
        tags[-1] = best.argmax(axis=0)
        for t in range(len(score) - 1, 0, -1):
            tags[t - 1] = back[t, tags[t], each]
        marked = tags.any(axis=0)
        return some[marked], tags[:, marked]

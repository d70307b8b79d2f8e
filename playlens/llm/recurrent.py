"""A small gated recurrent language model in numpy.

The output is factored: the model predicts the class of the next token and then
the token among the members of its class. Members of the open classes, which
hold all words outside the vocabulary, aren't the model's concern.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

#: Tokens in the vocabulary, and in each of its classes.
VOCABULARY, CLASS_SIZE = 512, 32
#: Classes of all other words.
OPEN_CLASSES = 48
HIDDEN = 24
#: Steps through which errors are carried back.
WINDOW = 24

_CLOSED = VOCABULARY // CLASS_SIZE
_START = VOCABULARY + OPEN_CLASSES


def _chosen(scores: np.ndarray, choice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each column's choice, and the sum of the exponentials that ``scores`` becomes."""
    scores -= scores.max(axis=0)
    picked = scores[choice, np.arange(len(choice))]
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    return picked - np.log(total), total


def _windows(first: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, by step and lane: where each begins (-1 for none), its text's end, whether it is the first.

    Lanes are about equally long, so that few windows run without others beside them.
    """
    size = -(-np.diff(first) // WINDOW)
    lane = np.zeros(len(size), dtype=np.int64)
    loads = [(0, k) for k in range(min(lanes, len(size)))]
    for text in np.argsort(-size, kind="stable").tolist():
        load, lane[text] = loads[0]
        heapq.heapreplace(loads, (load + int(size[text]), int(lane[text])))
    begin = np.full((max(loads)[0], len(loads)), -1, dtype=np.int64)
    end, fresh = begin.copy(), np.zeros(begin.shape, dtype=bool)
    upto = [0] * len(loads)
    for text, k in enumerate(lane.tolist()):
        rows = slice(upto[k], upto[k] + int(size[text]))
        begin[rows, k] = np.arange(first[text], first[text + 1], WINDOW)
        end[rows, k], fresh[upto[k], k] = first[text + 1], True
        upto[k] = rows.stop
    return begin, end, fresh


@dataclass
class Recurrent:
    """Weights: ``inputs`` (symbol to gates), ``state`` (hidden to gates), class and member outputs."""

    inputs: np.ndarray
    state: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Recurrent:
        """A model that at first predicts each symbol as often as it was counted."""
        rng, h = np.random.default_rng(7), HIDDEN
        counts = counts + 0.5
        closed = counts[:VOCABULARY].reshape(_CLOSED, CLASS_SIZE)
        classes = np.concatenate([closed.sum(axis=1), counts[VOCABULARY:]])
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)  # noise to break symmetry
        return cls(small(_START + 1, 3 * h), small(h, 3 * h), small(h, _CLOSED + OPEN_CLASSES),
                   np.log(classes / classes.sum()).astype(np.float32), small(h, VOCABULARY),
                   np.log(closed / closed.sum(axis=1, keepdims=True)).reshape(-1).astype(np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.to_class, self.class_bias, self.to_member, self.member_bias]

    def step(self, symbol: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the gates that led to it."""
        return tuple(x[0].T for x in self.run(symbol[None], h))

    def run(self, given: np.ndarray, h: np.ndarray, going_on: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """States after each of ``given`` (steps by rows), both gates, candidates, and what these got from the state.

        All are steps by units by rows, so that a gate is one piece of memory. Where
        ``going_on`` is 0, a row starts anew with this step.
        """
        half = np.repeat(np.array([0.5, 1], self.state.dtype), [2 * HIDDEN, HIDDEN])  # a sigmoid is a tanh of half
        x = (self.inputs * half)[given].transpose(0, 2, 1).copy()
        weights = (self.state * half).T.copy()
        from_state = np.empty_like(x)
        states = np.empty((len(given), HIDDEN, given.shape[1]), x.dtype)
        h = np.ascontiguousarray(h.T)
        part = np.empty_like(h)
        for t in range(len(given)):
            if going_on is not None:
                h = h * going_on[t]
            u = np.matmul(weights, h, out=from_state[t])
            gates, new, state = x[t, :2 * HIDDEN], x[t, 2 * HIDDEN:], states[t]
            gates += u[:2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new += np.multiply(u[2 * HIDDEN:], gates[HIDDEN:], out=part)
            np.tanh(new, out=new)
            np.subtract(h, new, out=state)
            state *= gates[:HIDDEN]
            state += new
            h = state
        return states, x[:, :HIDDEN], x[:, HIDDEN:2 * HIDDEN], x[:, 2 * HIDDEN:], from_state[:, 2 * HIDDEN:]

    def log_probability(self, h: np.ndarray, target: np.ndarray,
                        slopes: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target after state ``h``.

        With ``slopes``, adds those of the mean loss to them and returns the slope by ``h``.
        """
        n = len(target)
        kind = np.where(target < VOCABULARY, target // CLASS_SIZE, target - VOCABULARY + _CLOSED).astype(np.int16)
        order = np.argsort(kind, kind="stable")
        kind, target = kind[order], target[order]
        begin = np.searchsorted(kind, np.arange(_CLOSED + 1)).tolist()
        # The last column is for the bias.
        x = np.ones((n, HIDDEN + 1), h.dtype)
        x[:, :HIDDEN] = h[order]
        classes, members = np.vstack([self.to_class, self.class_bias]), np.vstack([self.to_member, self.member_bias])
        runs = [(slice(begin[k], begin[k + 1]), slice(k * CLASS_SIZE, (k + 1) * CLASS_SIZE))
                for k in range(_CLOSED) if begin[k] < begin[k + 1]]
        of_class, of_member = classes.T @ x.T, np.empty((CLASS_SIZE, begin[-1]), h.dtype)
        for rows, own in runs:
            np.matmul(members[:, own].T, x[rows].T, out=of_member[:, rows])
        member = target[:begin[-1]] % CLASS_SIZE
        found, total = _chosen(of_class, kind)
        more, member_total = _chosen(of_member, member)
        found[:begin[-1]] += more
        out = np.empty_like(found)
        out[order] = found
        if slopes is None:
            return out, None
        for scores, choice, sums in ((of_class, kind, total), (of_member, member, member_total)):
            scores *= 1 / (sums * n)
            scores[choice, np.arange(len(choice))] -= 1 / n
        by_class, by_member = (of_class @ x).T, np.zeros_like(members)
        by_x = of_class.T @ self.to_class.T
        for rows, own in runs:
            by_member[:, own] = (of_member[:, rows] @ x[rows]).T
            by_x[rows] += of_member[:, rows].T @ self.to_member[:, own].T
        for slope, more in zip(slopes[2:], (by_class[:-1], by_class[-1], by_member[:-1], by_member[-1])):
            slope += more
        back = np.empty_like(by_x)
        back[order] = by_x
        return out, back

    def slopes(self, given: np.ndarray, target: np.ndarray, h: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Slopes of the mean loss over a window (steps by rows; -1 where a text has ended), and the last state."""
        states, keep, reset, new, from_state = self.run(given, h)
        out = [np.zeros_like(x) for x in self.arrays()]
        real = target >= 0
        back = np.zeros((*target.shape, HIDDEN), h.dtype)
        if real.any():
            back[real] = self.log_probability(states.transpose(0, 2, 1)[real], target[real], out)[1]
        back = back.transpose(0, 2, 1).copy()
        before = np.concatenate([h.T[None], states[:-1]])
        # How the loss moves with both gates and with the candidate, for each unit of slope by the state.
        by_new = (1 - keep) * (1 - new * new)
        by_state = np.stack([(before - new) * keep * (1 - keep), by_new * from_state * reset * (1 - reset),
                             by_new * reset], axis=1)
        carried = np.zeros_like(back[0])
        for t in range(len(given) - 1, -1, -1):
            now, step = back[t], by_state[t]
            now += carried
            step *= now
            np.matmul(self.state, step.reshape(3 * HIDDEN, -1), out=carried)
            carried += now * keep[t]
        by_state = by_state.reshape(len(given), 3 * HIDDEN, -1)
        out[1] += (before @ by_state.transpose(0, 2, 1)).sum(axis=0)
        np.multiply(back, by_new, out=by_state[:, 2 * HIDDEN:])
        symbols = len(self.inputs)
        places = given[:, None] + symbols * np.arange(3 * HIDDEN)[:, None]
        out[0] += np.bincount(places.reshape(-1), by_state.reshape(-1), self.inputs.size).reshape(-1, symbols).T
        return out, states[-1].T

    def train(self, symbols: np.ndarray, first: np.ndarray, lanes: int = 64, rate: float = 0.01) -> None:
        """One pass over whole texts, whose symbols stand from ``first[i]`` to ``first[i + 1]``.

        Texts run side by side in lanes, one after another in each. The state is
        carried from window to window until a text ends; the next text begins
        with a window of its own.
        """
        begin, end, fresh = _windows(first, lanes)
        given = np.roll(symbols, 1)
        given[first[:-1]] = _START
        # From here on the model's arrays are parts of ``weights``, so that a few operations move all of them.
        weights = np.concatenate([x.reshape(-1) for x in self.arrays()])
        ends = np.cumsum([x.size for x in self.arrays()])
        self.inputs, self.state, self.to_class, self.class_bias, self.to_member, self.member_bias = (
            part.reshape(x.shape) for part, x in zip(np.split(weights, ends[:-1]), self.arrays()))
        mean, square, change = np.zeros_like(weights), np.zeros_like(weights), np.empty_like(weights)
        state = np.zeros((begin.shape[1], HIDDEN), dtype=np.float32)
        for step in range(len(begin)):
            going = np.flatnonzero(begin[step] >= 0)
            at = begin[step, going] + np.arange(WINDOW)[:, None]
            inside = at < end[step, going]
            at = np.minimum(at, len(symbols) - 1)
            slopes, state[going] = self.slopes(given[at], np.where(inside, symbols[at], -1),
                                               state[going] * ~fresh[step, going][:, None])
            slope = np.concatenate([x.reshape(-1) for x in slopes])
            mean *= 0.9
            mean += np.multiply(slope, 0.1, out=change)
            square *= 0.99
            slope *= slope
            slope *= 0.01
            square += slope
            np.multiply(square, 1 / (1 - 0.99 ** (step + 1)), out=change)
            np.sqrt(change, out=change)
            change += 1e-6
            np.divide(mean, change, out=change)
            change *= rate / (1 - 0.9 ** (step + 1))
            weights -= change

    def score(self, symbols: np.ndarray, first: np.ndarray, lanes: int = 512) -> np.ndarray:
        """Log-probability of each text, whose symbols stand from ``first[i]`` to ``first[i + 1]``.

        Texts run side by side in lanes, one after another in each. The state is
        carried from window to window until a text ends.
        """
        n = len(symbols)
        given = np.roll(symbols, 1)
        given[first[:-1]] = _START
        going_on = np.ones(n, dtype=self.state.dtype)
        going_on[first[:-1]] = 0
        begin = first[np.unique(np.searchsorted(first[:-1], np.linspace(0, n, lanes, endpoint=False)))
                      .clip(max=len(first) - 2)]
        begin = np.unique(np.append(0, begin))
        length = np.diff(np.append(begin, n))
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        h = np.zeros((len(begin), HIDDEN), dtype=self.state.dtype)
        out = np.zeros(n, dtype=np.float32)
        for t in range(0, int(length[0]), WINDOW):
            going = int(np.searchsorted(-length, -t, side="left"))
            steps = np.arange(t, min(t + WINDOW, int(length[0])))[:, None]
            inside = steps < length[:going]
            at = np.minimum(begin[:going] + steps, n - 1)
            states = self.run(given[at], h[:going], going_on[at])[0]
            h, at = states[-1].T, at[inside]
            out[at] = self.log_probability(states.transpose(0, 2, 1)[inside], symbols[at])[0]
        return np.add.reduceat(out.astype(np.float64), first[:-1])

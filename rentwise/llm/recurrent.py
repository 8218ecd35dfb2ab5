"""A gated recurrent language model with a class-factored softmax, in numpy.

Inputs are token numbers.  Numbers below ``words`` are frequent words, each in
a class of up to ``CLASS_WORDS``; every number from there on is a class of rare
words by itself.  The probability of a token is that of its class times, for a
frequent word, that of the word in its class; both depend on the hidden state.
"""

from __future__ import annotations

import numpy as np

CLASS_WORDS = 64
Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(x * np.float32(0.5))
    x += 1
    x *= np.float32(0.5)
    return x


def log_total(x: np.ndarray) -> np.ndarray:
    """Logarithm of each row's sum of exponentials; states lie within 1, so the logits are far from overflow."""
    return np.log(np.exp(x) @ np.ones(x.shape[1], dtype=x.dtype))


def initial(counts: np.ndarray, words: int, hidden: int, seed: int = 0) -> Weights:
    """Small random weights; the biases alone give every token its share of ``counts``."""
    rng = np.random.default_rng(seed)
    classes = -(-words // CLASS_WORDS)
    padded = np.zeros(classes * CLASS_WORDS)
    padded[:words] = counts[:words] + 0.5
    mass = np.concatenate([padded.reshape(classes, CLASS_WORDS).sum(axis=1), counts[words:] + 0.5])
    small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    with np.errstate(divide="ignore"):
        inner = np.maximum(np.log(padded), -1e4).reshape(classes, CLASS_WORDS)
    return {
        "input": small(len(counts), 3 * hidden),
        "state": small(hidden, 3 * hidden),
        "class": small(hidden, len(mass)) * np.float32(0.1),
        "class_bias": np.log(mass / mass.sum()).astype(np.float32),
        "word": small(classes, hidden, CLASS_WORDS) * np.float32(0.1),
        "word_bias": inner.astype(np.float32),
    }


def class_of(tokens: np.ndarray, words: int) -> np.ndarray:
    return np.where(tokens < words, tokens // CLASS_WORDS, tokens - words + -(-words // CLASS_WORDS))


def advance(w: Weights, tokens: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The state after reading one token per row, and what its gradient needs."""
    n = h.shape[1]
    given, held = w["input"][tokens], h @ w["state"]
    gates = sigmoid(given[:, : 2 * n] + held[:, : 2 * n])
    z, r = gates[:, :n], gates[:, n:]
    new = np.tanh(given[:, 2 * n :] + r * held[:, 2 * n :])
    return new + z * (h - new), (h, z, r, new, held[:, 2 * n :])


def groups(classes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Rows of each class."""
    order = np.argsort(classes, kind="stable")
    found, starts = np.unique(classes[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, starts[1:])))


def log_probabilities(w: Weights, states: np.ndarray, targets: np.ndarray, words: int) -> np.ndarray:
    """Natural logarithm of each target's probability; for rare words that of their class."""
    classes = class_of(targets, words)
    logits = states @ w["class"]
    logits += w["class_bias"]
    out = logits[np.arange(len(targets)), classes] - log_total(logits)
    for c, rows in groups(classes):
        if c < len(w["word"]):
            logits = states[rows] @ w["word"][c]
            logits += w["word_bias"][c]
            out[rows] += logits[np.arange(len(rows)), targets[rows] - c * CLASS_WORDS] - log_total(logits)
    return out


def excess(logits: np.ndarray, targets: np.ndarray, scale: np.float32) -> np.ndarray:
    """How far each row's probabilities lie above its target, times ``scale``; overwrites ``logits``."""
    np.exp(logits, out=logits)
    logits *= (scale / (logits @ np.ones(logits.shape[1], dtype=logits.dtype)))[:, None]
    logits[np.arange(len(targets)), targets] -= scale
    return logits


def gradients(w: Weights, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray, words: int) -> tuple[Weights, np.ndarray]:
    """Gradients of the mean log loss over one window (steps x rows), truncated at its start, and the last state."""
    steps, rows = inputs.shape
    n = h.shape[1]
    states, kept = [], []
    for t in range(steps):
        h, k = advance(w, inputs[t], h)
        states.append(h)
        kept.append(k)
    # in the order of the targets, the words of a class are neighbours
    order = np.argsort(targets.ravel(), kind="stable")
    flat, goal = np.concatenate(states)[order], targets.ravel()[order]
    classes, scale = class_of(goal, words), np.float32(1 / len(goal))
    g = {name: np.zeros_like(x) for name, x in w.items()}
    p = excess(flat @ w["class"] + w["class_bias"], classes, scale)
    g["class"], g["class_bias"] = flat.T @ p, p.sum(axis=0)
    sorted_back = p @ w["class"].T
    bounds = np.searchsorted(classes, np.arange(len(w["word"]) + 1))
    for c in np.flatnonzero(np.diff(bounds)):
        at = slice(bounds[c], bounds[c + 1])
        q = excess(flat[at] @ w["word"][c] + w["word_bias"][c], goal[at] - c * CLASS_WORDS, scale)
        g["word"][c], g["word_bias"][c] = flat[at].T @ q, q.sum(axis=0)
        sorted_back[at] += q @ w["word"][c].T
    back = np.empty_like(sorted_back)
    back[order] = sorted_back
    back = back.reshape(steps, rows, n)
    before, z, r, new, held = (np.stack(x) for x in zip(*kept))
    to_new = (1 - z) * (1 - new * new)
    to_z, to_r = (before - new) * z * (1 - z), held * r * (1 - r)
    later, inner, d_new = np.zeros_like(h), np.empty((steps, rows, 3 * n), dtype=h.dtype), np.empty_like(new)
    for t in range(steps - 1, -1, -1):
        d = back[t] + later
        np.multiply(d, to_new[t], out=d_new[t])
        np.multiply(d, to_z[t], out=inner[t, :, :n])
        np.multiply(d_new[t], to_r[t], out=inner[t, :, n : 2 * n])
        np.multiply(d_new[t], r[t], out=inner[t, :, 2 * n :])
        later = d * z[t] + inner[t] @ w["state"].T
    g["state"] = before.reshape(-1, n).T @ inner.reshape(-1, 3 * n)
    inner[:, :, 2 * n :] = d_new
    order = np.argsort(inputs.ravel(), kind="stable")
    found, firsts = np.unique(inputs.ravel()[order], return_index=True)
    g["input"][found] = np.add.reduceat(inner.reshape(-1, 3 * n)[order], firsts)
    return g, h


def train(w: Weights, stream: np.ndarray, words: int, begin: float = 0.0, end: float = 1.0, rows: int = 128, steps: int = 20, rate: float = 8e-3) -> Weights:
    """Truncated backpropagation through time over a stream of tokens cut into parallel rows.

    Every token is trained on: where the last row is too short, it goes on with the stream's
    beginning.  The rate falls over the whole training, of which this is the part from
    ``begin`` to ``end``.
    """
    if len(stream) < 2:
        return w
    rows = min(rows, len(stream) - 1)
    length = -(-(len(stream) - 1) // rows)
    filled = np.resize(stream, rows * length + 1)
    inputs, targets = (x.reshape(rows, length).T for x in (filled[:-1], filled[1:]))
    first, second = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    total = -(-length // steps)
    h = np.zeros((rows, w["state"].shape[0]), dtype=np.float32)
    for done, at in enumerate(range(0, length, steps), 1):
        g, h = gradients(w, inputs[at : at + steps], targets[at : at + steps], h, words)
        size = np.sqrt(sum(float(np.vdot(x, x)) for x in g.values()))
        pace = rate * (1 - 0.95 * (begin + (end - begin) * done / total)) * np.sqrt(1 - 0.99**done) / (1 - 0.9**done)
        for k, x in g.items():
            x *= np.float32(0.1 * min(1.0, 1.0 / max(size, 1e-9)))
            first[k] *= np.float32(0.9)
            first[k] += x
            x *= x  # a hundredth of the square
            second[k] *= np.float32(0.99)
            second[k] += x
            np.sqrt(second[k], out=x)
            x += np.float32(1e-6)
            np.divide(first[k], x, out=x)
            x *= np.float32(pace)
            w[k] -= x
    return w


def document_log_likelihoods(w: Weights, tokens: np.ndarray, bounds: np.ndarray, start: int, words: int, rows: int = 1024, steps: int = 32) -> np.ndarray:
    """Natural log-likelihood of each whole document; the state is carried from window to window."""
    lengths = np.diff(bounds)
    order, out = np.argsort(-lengths, kind="stable"), np.zeros(len(lengths))
    for at in range(0, len(order), rows):
        docs = order[at : at + rows]
        length, begin = lengths[docs], bounds[docs]
        h = np.zeros((len(docs), w["state"].shape[0]), dtype=np.float32)
        last = np.full(len(docs), start)
        for t in range(0, int(length[0]), steps):
            states, targets, owners = [], [], []
            for i in range(t, min(t + steps, int(length[0]))):
                n = int(np.searchsorted(-length, -i))  # documents longer than i come first
                h, last = advance(w, last[:n], h[:n])[0], tokens[begin[:n] + i]
                states.append(h)
                targets.append(last)
                owners.append(docs[:n])
            found = log_probabilities(w, np.concatenate(states), np.concatenate(targets), words)
            out += np.bincount(np.concatenate(owners), found, minlength=len(out))
    return out

"""A small causal self-attention language model in NumPy, for scoring whole corpora.

Texts are subword ids.  Every id belongs to a class: each frequent id to one of its own, the others to
shared ones.  The model attends over the classes of the tokens before a token and predicts first the group
of its class, then the class; within a class, ids are as likely as they are frequent in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 32  # tokens scored at once, each with the block before them as context
OWN, SHARED = 960, 64
CLASSES = OWN + SHARED
GROUPS = 32
MEMBERS = CLASSES // GROUPS
PAD = CLASSES  # stands before a text and after its end
FITTED = ("query", "key", "value", "own", "to_group", "to_class", "place")  # weights that are not counted
_ONES = np.ones(2 * BLOCK, dtype=np.float32)  # a product with them adds up rows
_AT_ONCE = 32  # blocks whose attention fits a core's cache


@dataclass
class Model:
    """Class of each id, log share of each id in its class, and the weights."""

    class_of: np.ndarray
    within: np.ndarray
    weights: dict[str, np.ndarray]


def make_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give frequent ids classes of their own and cut the others, by frequency, into classes of like weight."""
    order = np.argsort(-counts, kind="stable")
    class_of = np.empty(len(counts), dtype=np.int64)
    class_of[order[:OWN]] = np.arange(OWN)
    rest = order[OWN:]
    smooth = counts.astype(float) + 1
    share = np.cumsum(smooth[rest]) / smooth[rest].sum()
    class_of[rest] = OWN + np.minimum((share * SHARED).astype(int), SHARED - 1)
    return class_of, np.log(smooth / np.bincount(class_of, smooth, CLASSES)[class_of])


def blocks(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(inputs, targets) of a text in blocks, after one empty block; -1 pads.  A text begins after an end."""
    n = -(-(len(ids) + 1) // BLOCK) + 1
    inputs, targets = np.full((2, n * BLOCK), -1, dtype=np.int64)
    inputs[BLOCK] = end
    inputs[BLOCK + 1:BLOCK + 1 + len(ids)] = ids
    targets[BLOCK:BLOCK + len(ids)] = ids
    targets[BLOCK + len(ids)] = end
    return inputs.reshape(n, BLOCK), targets.reshape(n, BLOCK)


def attend(w: dict[str, np.ndarray], seen: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """What the model knows after each token of the last block of ``seen`` (n, 2 * BLOCK)."""
    last = seen[:, BLOCK:]
    q, k, v = w["query"].take(last, axis=0), w["key"].take(seen, axis=0), w["value"].take(seen, axis=0)
    a = q @ k.transpose(0, 2, 1)
    a += w["place"]
    np.exp(a, out=a)
    padded = np.flatnonzero((seen == PAD).any(axis=1))
    if len(padded):
        a[padded] *= (seen[padded] != PAD)[:, None]
    a /= (a @ _ONES[:2 * BLOCK] + np.float32(1e-9))[..., None]
    read = a @ v
    z = w["own"].take(last, axis=0)
    z += read
    np.tanh(z, out=z)
    return z, {"q": q, "k": k, "v": v, "a": a, "read": read}


def _choose(logits: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """Turn ``logits`` into probabilities, in place; returns the logarithm of each row's ``picked`` one."""
    np.exp(logits, out=logits)
    logits /= (logits @ _ONES[:logits.shape[1]])[:, None]
    return np.log(logits.reshape(-1).take(picked + np.arange(len(logits)) * logits.shape[1]) + np.float32(1e-30))


def predict(w: dict[str, np.ndarray], z: np.ndarray, before: np.ndarray, want: np.ndarray,
            grads: dict[str, np.ndarray] | None = None) -> np.ndarray:
    """Log probability of the classes ``want`` after the classes ``before``, given what attention knows.

    With ``grads``, adds the gradients of the summed loss for the output weights and, as "z", for ``z``.
    """
    order = np.argsort((want // MEMBERS).astype(np.int16), kind="stable")  # tokens of a group share its weights
    z, before, (group, member) = z.take(order, axis=0), before[order], np.divmod(want[order], MEMBERS)
    ends = np.cumsum(np.bincount(group, minlength=GROUPS)).tolist()
    parts = [(g, slice(lo, hi)) for g, (lo, hi) in enumerate(zip([0, *ends], ends)) if lo < hi]

    groups = z @ w["to_group"]
    groups += w["pair_group"].take(before, axis=0)
    members = w["pair_class"].reshape(-1, MEMBERS).take(before * GROUPS + group, axis=0)
    for g, rows in parts:
        members[rows] += z[rows] @ w["to_class"][g]
    found = np.empty(len(want), dtype=np.float32)
    found[order] = _choose(groups, group) + _choose(members, member)
    if grads is not None:
        each = np.arange(len(want))
        groups[each, group] -= 1
        members[each, member] -= 1
        back = groups @ w["to_group"].T
        grads["to_group"] += z.T @ groups
        for g, rows in parts:
            back[rows] += members[rows] @ w["to_class"][g].T
            grads["to_class"][g] += z[rows].T @ members[rows]
        grads["z"][order] += back
    return found


def score_blocks(model: Model, seen: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """log10 probability of each target given the tokens before it; 0 where a target is padding."""
    out = np.zeros(targets.shape, dtype=np.float64)
    for at in range(0, len(seen), 1024):
        part = slice(at, at + 1024)
        z = np.concatenate([attend(model.weights, seen[i:i + 32])[0]  # small enough for a core's cache
                            for i in range(at, min(at + 1024, len(seen)), 32)])
        real = targets[part] >= 0
        ids = targets[part][real]
        out[part][real] = predict(model.weights, z[real], seen[part, BLOCK:][real], model.class_of[ids]) + model.within[ids]
    return out / np.log(10)


def seen_blocks(model: Model, inputs: np.ndarray) -> np.ndarray:
    """Each block of classes with the one before it; the first block of ``inputs`` is only context."""
    classes = np.where(inputs >= 0, model.class_of[inputs], PAD)
    return np.concatenate([classes[:-1], classes[1:]], axis=1)


def score_texts(model: Model, texts: list[np.ndarray], end: int) -> np.ndarray:
    """log10 probability of each text, its end included; every token is scored once."""
    parts = [blocks(ids, end) for ids in texts]
    seen = np.concatenate([seen_blocks(model, i) for i, _ in parts])
    targets = np.concatenate([t[1:] for _, t in parts])
    text = np.repeat(np.arange(len(texts)), [len(t) - 1 for _, t in parts])
    return np.bincount(text, score_blocks(model, seen, targets).sum(axis=1), len(texts))


def start(counts: np.ndarray, pairs: np.ndarray, width: int = 32, seed: int = 3) -> Model:
    """A model that knows how often ids occur and classes follow each other (``pairs``, by class before and after).

    What the tokens before them add is still unknown to its attention.
    """
    draw = np.random.default_rng(seed)
    model = Model(*make_classes(counts), {})
    prior = np.bincount(model.class_of, counts + 1.0, CLASSES)
    pair = np.zeros((CLASSES + 1, CLASSES))
    pair[:CLASSES] = pairs
    pair = (pair + 60 * prior / prior.sum()).reshape(-1, GROUPS, MEMBERS)
    groups = pair.sum(axis=2)

    def some(*shape: int, size: float) -> np.ndarray:
        return (draw.standard_normal(shape) * size).astype(np.float32)

    model.weights = {
        **{n: some(CLASSES + 1, width, size=0.2) for n in ("query", "key", "value", "own")},
        "to_group": some(width, GROUPS, size=0.02), "to_class": some(GROUPS, width, MEMBERS, size=0.02),
        "place": np.where(np.arange(2 * BLOCK) <= np.arange(BLOCK)[:, None] + BLOCK, 0, -1e9).astype(np.float32),
        "pair_group": np.log(groups / groups.sum(axis=1, keepdims=True)).astype(np.float32),
        "pair_class": np.log(pair / groups[..., None]).astype(np.float32)}
    return model


def count_pairs(class_of: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """How often each class follows each other one in a stream of ids."""
    classes = class_of[ids]
    return np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=CLASSES * CLASSES).reshape(CLASSES, CLASSES)


class Trainer:
    """Fits the weights of attention with Adam, in place; counted weights stay as they are."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.steps = weights, 0
        self.moments = {n: (np.zeros_like(weights[n]), np.zeros_like(weights[n])) for n in FITTED}

    def step(self, seen: np.ndarray, want: np.ndarray, rate: float) -> None:
        """Learn from blocks of classes ``seen`` (n, 2 * BLOCK) and the classes ``want`` after them (-1 pads)."""
        self.steps += 1
        rate *= (1 - 0.99 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
        grads = _gradients(self.weights, seen, want)
        for n, (m, s) in self.moments.items():
            g = grads[n]
            m += np.float32(0.1) * (g - m)
            g *= g
            g -= s
            g *= np.float32(0.01)
            s += g
            np.sqrt(s, out=g)
            g += np.float32(1e-8)
            np.divide(m, g, out=g)
            g *= np.float32(rate)
            self.weights[n] -= g


def train(counts: np.ndarray, inputs: np.ndarray, targets: np.ndarray, steps: int = 500, batch: int = 96,
          width: int = 32, rate: float = 0.015, seed: int = 3, pairs: np.ndarray | None = None) -> Model:
    """Fit the weights to blocks (n, 2 * BLOCK inputs and BLOCK targets, -1 pads), ``batch`` of them in each step.

    How often classes follow each other is given as ``pairs``, or else counted in the blocks; attention learns what
    the tokens before them add.  Without blocks, only counts are known.
    """
    draw = np.random.default_rng(seed)
    class_of, _ = make_classes(counts)
    seen = np.where(inputs >= 0, class_of[inputs], PAD)
    want = np.where(targets >= 0, class_of[targets], -1)
    if pairs is None:
        real = want >= 0
        pairs = np.zeros((CLASSES, CLASSES))
        np.add.at(pairs, (seen[:, BLOCK:][real], want[real]), 1)
    model = start(counts, pairs, width, seed)
    trainer = Trainer(model.weights)
    for step in range(1, steps + 1 if len(seen) else 1):
        chosen = draw.integers(0, len(seen), batch)
        trainer.step(seen[chosen], want[chosen], rate * (1 - step / (steps + 1)))
    return model


def _gradients(w: dict[str, np.ndarray], seen: np.ndarray, want: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean loss over the real targets."""
    parts = [slice(at, at + _AT_ONCE) for at in range(0, len(seen), _AT_ONCE)]
    known = [attend(w, seen[part]) for part in parts]
    z = np.concatenate([z for z, _ in known])
    real, last = want >= 0, seen[:, BLOCK:]
    grads = {n: np.zeros_like(w[n]) for n in ("to_group", "to_class")} | {"z": np.zeros((real.sum(), z.shape[2]), np.float32)}
    predict(w, z[real], last[real], want[real], grads)
    inner = np.zeros_like(z)
    inner[real] = grads.pop("z")
    inner *= 1 - z * z

    width = z.shape[2]
    of_last, of_seen = (np.empty((*x.shape, 2 * width), dtype=np.float32) for x in (last, seen))
    grads["place"] = np.zeros_like(w["place"])
    for part, (_, x) in zip(parts, known):
        scores = inner[part] @ x["v"].transpose(0, 2, 1)
        scores -= ((inner[part] * x["read"]) @ _ONES[:width])[..., None]
        scores *= x["a"]
        grads["place"] += scores.sum(axis=0)
        of_last[part, :, :width], of_last[part, :, width:] = inner[part], scores @ x["k"]
        of_seen[part, :, :width] = x["a"].transpose(0, 2, 1) @ inner[part]
        of_seen[part, :, width:] = scores.transpose(0, 2, 1) @ x["q"]

    def by_class(classes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = classes.reshape(-1, 1) * (2 * width) + np.arange(2 * width)
        out = np.bincount(cells.reshape(-1), rows.reshape(-1), (CLASSES + 1) * 2 * width).astype(np.float32).reshape(-1, 2 * width)
        return out[:, :width], out[:, width:]

    grads["own"], grads["query"] = by_class(last, of_last)
    grads["value"], grads["key"] = by_class(seen, of_seen)
    return {n: g / np.float32(max(1, real.sum())) for n, g in grads.items()}

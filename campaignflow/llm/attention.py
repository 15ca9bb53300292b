"""A small causal self-attention language model over subword ids, in numpy.

Subwords belong to 64 classes.  Attention over the preceding subwords, together with the
last one, predicts the class of the next; within the class, counts after the last subword
give its probability.  All probabilities of a next subword sum to one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

CLASSES, WIDTH, STRIDE = 64, 16, 16
# A window scores STRIDE subwords, each of which sees those before it and the STRIDE before the window.
WINDOW = 2 * STRIDE
SMOOTHING = 4.0
SLOTS = 1 << 20
# Groups of texts, and the most common subwords that tell them apart.
GROUPS, COMMON = 8, 512
# Sums over all classes, and over those of subwords that begin a word or end the text; see _classes.
SUMS = np.stack([np.ones(CLASSES), np.arange(CLASSES) & 4 > 0], axis=1).astype(np.float32)


@dataclass
class AttentionModel:
    end_id: int
    cls: np.ndarray  # class of every subword id
    share: np.ndarray  # probability of every subword within its class
    after: np.ndarray  # (id, class): how often the class followed the subword
    skip: np.ndarray  # (id, class): log probability of the class after the subword
    pair_keys: np.ndarray  # frequent pairs of neighbours, one a slot
    pair_counts: np.ndarray
    weights: dict[str, np.ndarray]

    def log10_probabilities(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each subword of texts laid end to end, and of a new word beginning there.

        ``first`` has where each text starts, and the end.  Every text must end with ``end_id``, which is
        also what its first subword follows.
        """
        previous = preceding(ids, first, self.end_id)
        out, begins = self._in_class(previous, ids), np.zeros(len(ids), np.float32)
        for places, seen, scored in windows(first, 256):
            at = places[:, STRIDE:][scored]
            *_, chosen, begin = self._forward(previous, ids, places, seen)
            out[at] += chosen[scored]
            begins[at] = begin[scored]
        return out / np.float32(np.log(10)), begins / np.float32(np.log(10))

    def fit(self, ids: np.ndarray, first: np.ndarray, rate: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
        """Fit the weights to texts by gradient descent (Adam), in one pass.

        Returns what ``log10_probabilities`` does, for each subword from before the weights have seen it, and
        without its own share in the counts.
        """
        previous, random = preceding(ids, first, self.end_id), np.random.default_rng(1)
        out, begins = self._in_class(previous, ids, own=1), np.zeros(len(ids), np.float32)
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        batches = list(windows(first, 256))
        for step, k in enumerate(random.permutation(len(batches)), 1):
            places, seen, scored = batches[k]
            at = places[:, STRIDE:][scored]
            gradients, chosen, begin = self._gradients(previous, ids, places, seen, scored)
            out[at] += chosen[scored]
            begins[at] = begin[scored]
            for name, gradient in gradients.items():
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                self.weights[name] = self.weights[name] - (
                    rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return out / np.float32(np.log(10)), begins / np.float32(np.log(10))

    def _in_class(self, previous: np.ndarray, ids: np.ndarray, own: int = 0) -> np.ndarray:
        keys = previous.astype(np.int64) << 32 | ids
        slots = pair_slots(keys)
        held = self.pair_keys[slots] == keys
        seen = np.where(held, self.pair_counts[slots] - np.float32(own), np.float32(0))
        return np.log((seen + SMOOTHING * self.share[ids]) / (self.after[previous, self.cls[ids]] - own * held + SMOOTHING)).astype(np.float32)

    def _forward(self, previous: np.ndarray, ids: np.ndarray, places: np.ndarray, seen: np.ndarray) -> tuple:
        """At each scored place (window, place): log probability of the true class, and of those that begin a word together.

        Before them come the steps on the way, for the gradient.
        """
        w, last = self.weights, previous[places]
        c = self.cls[last]
        own = c[:, STRIDE:]
        keys, values, queries = (w["embed"] @ w[n] for n in ("key", "value", "query"))
        # What one class pays to another is worked out once for each two classes.
        pairs = own[:, :, None] * CLASSES + c[:, None, :]
        scores = np.exp(np.minimum(queries @ keys.T, np.float32(40))).take(pairs)
        # Mask what comes later and what lies before the text.
        scores *= np.exp(np.minimum(w["distance"], np.float32(40))) * VISIBLE
        scores *= seen[:, None, :]
        scores /= np.einsum("ijk->ij", scores)[:, :, None]
        mixed = scores @ values[c]
        logits = mixed.reshape(-1, WIDTH) @ w["out"]
        logits += self.skip[last[:, STRIDE:].ravel()]
        target = self.cls[ids[places[:, STRIDE:]]].ravel()
        chosen = logits[np.arange(len(logits)), target]
        np.exp(logits, out=logits)
        sums = logits @ SUMS
        logs = np.log(sums)
        return (c, pairs, queries, keys, values, scores, mixed, logits, sums[:, :1], target,
                (chosen - logs[:, 0]).reshape(own.shape), (logs[:, 1] - logs[:, 0]).reshape(own.shape))

    def _gradients(self, previous, ids, places, seen, scored) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Gradient of the mean negative log probability of the true classes, and what ``_forward`` ends with."""
        w = self.weights
        c, pairs, queries, keys, values, attention, mixed, error, sums, target, chosen, begin = self._forward(previous, ids, places, seen)
        error /= sums
        error[np.arange(len(error)), target] -= 1
        error *= scored.reshape(-1, 1) / np.float32(scored.sum())
        d_mixed = (error @ w["out"].T).reshape(mixed.shape)
        d_attention = d_mixed @ values[c].transpose(0, 2, 1)
        d_attention -= np.einsum("ijk,ijk->ij", d_attention, attention)[:, :, None]
        d_attention *= attention
        of_pair = np.bincount(pairs.ravel(), d_attention.ravel(), CLASSES ** 2).reshape(CLASSES, CLASSES).astype(np.float32)
        of_value = (attention.transpose(0, 2, 1) @ d_mixed).reshape(-1, WIDTH)
        tables = {"value": _class_sums(of_value, c.ravel()), "key": of_pair.T @ queries, "query": of_pair @ keys}
        gradients = {n: w["embed"].T @ table for n, table in tables.items()}
        gradients["embed"] = sum(table @ w[n].T for n, table in tables.items())
        return gradients | {"out": mixed.reshape(-1, WIDTH).T @ error, "distance": d_attention.sum(axis=0)}, chosen, begin


#: Which of a window's places each scored place may see: itself and those before it.
VISIBLE = (np.arange(WINDOW)[None, :] <= np.arange(STRIDE, WINDOW)[:, None]).astype(np.float32)


def _class_sums(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class."""
    n = np.bincount(classes, minlength=CLASSES)
    sums = np.zeros((CLASSES, rows.shape[1]), np.float32)
    order = np.argsort(classes.astype(np.uint8), kind="stable")  # bytes are sorted in one pass
    sums[n > 0] = np.add.reduceat(rows[order], (np.cumsum(n) - n)[n > 0])
    return sums


def preceding(ids: np.ndarray, first: np.ndarray, end_id: int) -> np.ndarray:
    """The subword before each one; before a text stands the end of another."""
    previous = np.concatenate(([end_id], ids[:-1]))
    previous[first[:-1]] = end_id
    return previous


def windows(first: np.ndarray, batch: int):
    """Windows over texts laid end to end, some at a time.

    Yields each window's places in the row of subwords, which of them lie in its text, and
    which of its last STRIDE places are scored.  Every place is scored in one window.
    """
    lengths = np.diff(first)
    count = -(-lengths // STRIDE)
    text = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    for k in range(0, len(text), batch):
        t = text[k:k + batch]
        place = (number[k:k + batch, None] - 1) * STRIDE + np.arange(WINDOW)
        inside = (place >= 0) & (place < lengths[t, None])
        yield np.clip(place, 0, lengths[t, None] - 1) + first[t, None], inside, inside[:, STRIDE:]


def pair_slots(keys: np.ndarray) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64) & (SLOTS - 1)


def train(ids: np.ndarray, first: np.ndarray, vocabulary: int, end_id: int, starts_word: np.ndarray) -> AttentionModel:
    """Fit a model to texts in memory, laid end to end, each ending with ``end_id``."""
    pairs = np.unique(preceding(ids, first, end_id).astype(np.int64) << 32 | ids, return_counts=True)
    model = count_model(lambda sums: sums(ids, first), lambda: pairs, (ids, first), vocabulary, end_id, starts_word)
    model.fit(ids, first)
    return model


def count_model(total: Callable, frequent_pairs: Callable, some: tuple, vocabulary: int, end_id: int, starts_word: np.ndarray) -> AttentionModel:
    """A model whose counts are those of all texts, with attention weights that are not fitted yet.

    ``total(sums)`` adds up ``sums(ids, first)`` over all texts, however they are divided; ``frequent_pairs()`` gives
    the pairs of neighbours to keep, and their counts.  Text groups are first sought among ``some`` texts, then among all.
    """
    counts = total(lambda ids, first: np.bincount(ids, minlength=vocabulary)) + 0.01
    cls = _classes(total, some, counts, starts_word)
    in_class = np.bincount(cls, weights=counts, minlength=CLASSES)
    after = total(lambda ids, first: np.bincount(preceding(ids, first, end_id) * CLASSES + cls[ids], minlength=vocabulary * CLASSES))
    after = after.reshape(vocabulary, CLASSES)
    prior = (in_class + 1) / (in_class + 1).sum()
    skip = np.log((after + 8 * prior) / (after.sum(axis=1, keepdims=True) + 8)).astype(np.float32)

    keys, n = frequent_pairs()
    order = np.lexsort((keys, n))
    slots = pair_slots(keys[order])
    pair_keys, pair_counts = np.full(SLOTS, -1, np.int64), np.zeros(SLOTS, np.float32)
    pair_keys[slots], pair_counts[slots] = keys[order], n[order]  # the most frequent pair of a slot stays
    held = np.flatnonzero(pair_counts)
    kept = np.zeros((vocabulary, CLASSES), np.float32)
    np.add.at(kept, (pair_keys[held] >> 32, cls[pair_keys[held] & 0xFFFFFFFF]), pair_counts[held])

    random = np.random.default_rng(1)
    weights = {name: (random.standard_normal(shape) * scale).astype(np.float32) for name, shape, scale in (
        ("embed", (CLASSES, WIDTH), 0.5), ("key", (WIDTH, WIDTH), 0.2), ("query", (WIDTH, WIDTH), 0.2),
        ("value", (WIDTH, WIDTH), 0.2), ("distance", (STRIDE, WINDOW), 0.0), ("out", (WIDTH, CLASSES), 0.0))}
    return AttentionModel(end_id, cls, (counts / in_class[cls]).astype(np.float32), kept, skip, pair_keys, pair_counts, weights)


def _classes(total: Callable, some: tuple, counts: np.ndarray, starts_word: np.ndarray) -> np.ndarray:
    """Class of every subword: the group of texts it is typical of, whether it starts a word, and how common it is.

    Texts fall into eight groups by their most common subwords (k-means), which mostly parts languages.
    """
    size, order = len(counts), np.argsort(-counts, kind="stable")
    column = np.full(size, -1)
    column[order[:COMMON]] = np.arange(min(COMMON, size))
    profile = _profiles(*some, column)
    centres = profile[np.random.default_rng(0).integers(0, len(profile), GROUPS)]
    for each, rounds in ((lambda sums: sums(*some), 10), (total, 2)):
        for _ in range(rounds):
            sums = each(lambda ids, first: _group_sums(_profiles(ids, first, column), centres)).reshape(GROUPS, COMMON + 1)
            centres = np.where(sums[:, -1:] > 0, sums[:, :-1] / np.maximum(1, sums[:, -1:]), centres).astype(np.float32)

    def in_groups(ids, first):
        group = _nearest(_profiles(ids, first, column), centres)
        return np.bincount(np.repeat(group, np.diff(first)) * size + ids, minlength=GROUPS * size)

    in_group = total(in_groups).reshape(GROUPS, -1) + 0.01
    typical = (in_group / in_group.sum(axis=1, keepdims=True)).argmax(axis=0)
    mass = np.empty(size)
    mass[order] = np.cumsum(counts[order]) / counts.sum()
    return typical * 8 + starts_word * 4 + np.minimum(3, (mass * 4).astype(np.int64))


def _profiles(ids: np.ndarray, first: np.ndarray, column: np.ndarray) -> np.ndarray:
    """How much of each text the common subwords make up, as square roots."""
    place = np.repeat(np.arange(len(first) - 1) * COMMON, np.diff(first)) + column[ids]
    profile = np.bincount(place[column[ids] >= 0], minlength=(len(first) - 1) * COMMON).reshape(-1, COMMON).astype(np.float32)
    return np.sqrt(profile / np.maximum(1, profile.sum(axis=1, keepdims=True)))


def _nearest(profile: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (profile @ centres.T * 2 - (centres ** 2).sum(axis=1)).argmax(axis=1)


def _group_sums(profile: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Sum of the profiles nearest to each centre, and their number."""
    member = np.eye(GROUPS)[_nearest(profile, centres)]
    return np.column_stack([member.T @ profile, member.sum(axis=0)]).ravel()

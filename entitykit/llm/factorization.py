"""A factorization machine over hashed terms, scoring texts passage by passage (numpy).

A word gives three terms: itself and its first four and first five letters, each hashed
into a fixed number of buckets.  Every bucket has a weight and a short factor vector; the
score of a passage is the sum of its terms' weights plus the dot products of all pairs of
their factors, so that two harmless terms can be harmful together.  A text is as harmful
as its worst passage: passages of ``2 * HALF`` words overlap by half and cover it whole.
"""

from __future__ import annotations

import re
import zlib
from itertools import count

import numpy as np

BUCKETS = 1 << 18
FACTORS = 4
HALF = 24
TOKENS_AT_ONCE = 1 << 18
WORDS_KEPT = 1 << 18
TERMS = 3
LEAST_STEPS = 800

_WORD = re.compile(r"[^\W\d_]+")

Params = dict[str, np.ndarray]


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def term_buckets(word: str) -> tuple[int, int, int]:
    """Buckets of the word, of its first four letters and of its first five."""
    return tuple(
        zlib.crc32(f"{kind}{part}".encode("utf-8", "replace")) % BUCKETS
        for kind, part in (("w", word), ("4", word[:4]), ("5", word[:5]))
    )


class _Numbered(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self) -> None:
        super().__init__()
        self._next = count()

    def __missing__(self, word: str) -> int:
        self[word] = number = next(self._next)
        return number


def _halves(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every half passage in the joined tokens, and the text it belongs to."""
    parts = np.maximum(1, -(-sizes // HALF))
    owner = np.repeat(np.arange(len(sizes)), parts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(np.cumsum(sizes) - sizes, parts) + within * HALF, owner


def _with_next(sums: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Each half passage together with the next one of the same text."""
    joined = sums.copy()
    same = np.flatnonzero(owner[1:] == owner[:-1])
    joined[same] += sums[same + 1]
    return joined


def _passages(per_word: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(sums, scores, owner)`` of the passages of texts that have at least one word each."""
    starts, owner = _halves(sizes)
    sums = _with_next(np.add.reduceat(per_word[tokens], starts, axis=0), owner)
    factors = sums[:, 1 : 1 + FACTORS]
    return sums, sums[:, 0] + 0.5 * ((factors**2).sum(axis=1) - sums[:, 1 + FACTORS]), owner


def _per_word(weight: np.ndarray, factor: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Per word: summed weights, summed factors and summed squares of its terms' factors."""
    chosen = factor[terms]
    return np.column_stack([weight[terms].sum(axis=1), chosen.sum(axis=1), (chosen**2).sum(axis=(1, 2))])


class Scorer:
    """Scores whole texts; remembers the values of the words it has met, up to ``WORDS_KEPT``."""

    def __init__(self, params: Params) -> None:
        self.params = params
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbered()
        self.values = np.zeros((0, 2 + FACTORS))

    def _tokens(self, words: list[str]) -> np.ndarray:
        tokens = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        if len(self.numbers) > len(self.values):
            new = list(self.numbers)[len(self.values) :]
            terms = np.array([term_buckets(w) for w in new], dtype=np.int64)
            self.values = np.concatenate([self.values, _per_word(self.params["weight"], self.params["factor"], terms)])
        return tokens

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 per text; a text without words gets that of no evidence."""
        best = np.full(len(texts), -np.inf)
        waiting: list[str] = []
        owners: list[int] = []
        sizes: list[int] = []

        def settle() -> None:
            if waiting:
                if len(self.numbers) > WORDS_KEPT:
                    self._forget()
                _, scores, owner = _passages_of(self, waiting, sizes)
                np.maximum.at(best, np.asarray(owners)[owner], scores)
                waiting.clear(), owners.clear(), sizes.clear()

        for i, text in enumerate(texts):
            words = words_of(text)
            # pieces of a very long text overlap by one half passage, so no passage is lost
            for at in range(0, len(words), TOKENS_AT_ONCE):
                piece = words[at : at + TOKENS_AT_ONCE + HALF]
                waiting.extend(piece)
                owners.append(i)
                sizes.append(len(piece))
                if len(waiting) >= TOKENS_AT_ONCE:
                    settle()
        settle()
        best[np.isneginf(best)] = 0.0
        return 1 / (1 + np.exp(-np.clip(best + self.params["bias"][0], -30, 30)))


def _passages_of(scorer: Scorer, words: list[str], sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = scorer._tokens(words)
    return _passages(scorer.values, tokens, np.asarray(sizes))


def _association(held: list[np.ndarray], target: np.ndarray) -> np.ndarray:
    """Likelihood ratio statistic of each bucket's presence against the label.

    ``held`` lists the buckets of each text.  20 is passed by chance about once in 100,000.
    """
    both = np.bincount(np.concatenate(held), minlength=BUCKETS).astype(float)
    harmful = np.bincount(
        np.concatenate([h for h, t in zip(held, target) if t == 1]), minlength=BUCKETS
    ).astype(float)
    total = np.zeros(BUCKETS)
    for part, size in ((harmful, target.sum()), (both - harmful, (1 - target).sum())):
        odds = size / len(target)
        for seen, texts in ((part, both), (size - part, len(target) - both)):
            with np.errstate(divide="ignore", invalid="ignore"):
                total += np.where(seen > 0, 2 * seen * np.log(seen / np.maximum(texts * odds, 1e-12)), 0)
    return np.where(both > 0, total, 0)


def fit(
    texts: list[str], labels: list[int], least_association: float = 20.0, epochs: int = 40, batch: int = 128,
    rate: float = 0.02, decay: float = 0.002, seed: int = 7,
) -> Params:
    """Learns weights and factors from labelled texts by Adam on the log loss.

    A text's evidence is the mean of its passages' scores weighted towards the highest, so
    the passages that carry the label are found along the way.  Terms whose presence tells
    too little of the label (see ``_association``) keep the value zero, which keeps rare
    words from being learned by heart.  Both classes weigh the same.  Without examples of
    both classes every text gets 0.5.
    """
    rng = np.random.default_rng(seed)
    params = {
        "weight": np.zeros(BUCKETS, dtype=np.float32), "factor": np.zeros((BUCKETS, FACTORS), dtype=np.float32),
        "bias": np.zeros(1, dtype=np.float32),
    }
    numbers = _Numbered()
    docs = []
    target = []
    for text, label in zip(texts, labels):
        if words := words_of(text):
            docs.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
            target.append(label)
    target = np.array(target, dtype=np.float64)
    if len(set(target.tolist())) < 2:
        return params
    buckets = np.array([term_buckets(w) for w in numbers], dtype=np.int64)
    held = [np.unique(buckets[np.unique(d)]) for d in docs]
    used = np.flatnonzero(_association(held, target) >= least_association)
    place = np.full(BUCKETS, len(used))  # the last place stands for all terms left out and stays zero
    place[used] = np.arange(len(used))
    terms = place[buckets]
    values = np.zeros((len(used) + 1, 1 + FACTORS))
    values[:-1, 1:] = rng.normal(0, 0.02, (len(used), FACTORS))
    bias = 0.0
    first, second = np.zeros_like(values), np.zeros_like(values)
    share = target.mean()
    weight = np.where(target == 1, 0.5 / share, 0.5 / (1 - share))
    steps = 0
    epochs = max(epochs, LEAST_STEPS * batch // len(docs))
    for epoch in range(epochs):
        order = rng.permutation(len(docs))
        pace = rate * (1 - epoch / epochs) + rate / 50
        for at in range(0, len(order), batch):
            ids = order[at : at + batch]
            tokens = np.concatenate([docs[i] for i in ids])
            sizes = np.array([len(docs[i]) for i in ids])
            present, tokens = np.unique(tokens, return_inverse=True)
            own = terms[present]
            sums, scores, owner = _passages(_per_word(values[:, 0], values[:, 1:], own), tokens, sizes)
            begin = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            pull = np.exp(np.clip(scores - np.maximum.reduceat(scores, begin)[owner], -30, 0))
            pull /= np.add.reduceat(pull, begin)[owner]
            logit = np.add.reduceat(pull * scores, begin) + bias
            error = weight[ids] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target[ids]) / len(ids)
            slope = error[owner] * pull
            # a half passage takes part in its own passage and in the one before
            reach = np.column_stack([slope, slope[:, None] * sums[:, 1 : 1 + FACTORS]])
            back = np.flatnonzero(owner[1:] == owner[:-1])
            total = reach.copy()
            total[back + 1] += reach[back]
            starts, _ = _halves(sizes)
            per_token = np.repeat(total, np.diff(np.append(starts, len(tokens))), axis=0)
            by_word = np.column_stack([np.bincount(tokens, per_token[:, c], len(present)) for c in range(1 + FACTORS)])
            grads = decay * values / len(ids)
            for t in range(TERMS):
                at_term = own[:, t]
                step = by_word.copy()
                step[:, 1:] -= values[at_term, 1:] * by_word[:, :1]
                for c in range(1 + FACTORS):
                    grads[:, c] += np.bincount(at_term, step[:, c], len(values))
            steps += 1
            first += 0.1 * (grads - first)
            second += 0.001 * (grads**2 - second)
            values -= pace * (first / (1 - 0.9**steps)) / (np.sqrt(second / (1 - 0.999**steps)) + 1e-6)
            values[-1] = 0
            bias -= pace * error.sum() * 5
    params["weight"][used] = values[:-1, 0]
    params["factor"][used] = values[:-1, 1:]
    params["bias"][0] = bias
    return params

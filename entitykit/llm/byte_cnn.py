"""A small byte-level convolutional classifier in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover the whole text.  Learned
filters slide over each chunk, every filter keeps its largest response there, a hidden
layer turns the responses into the chunk's evidence, and the mean evidence of all chunks
gives one probability.
"""

from __future__ import annotations

import numpy as np

CHUNK = 256
OVERLAP = 32
WIDTH = 8
STRIDE = 4
DIMS = 8
FILTERS = 32
HIDDEN = 16
CHUNKS_AT_ONCE = 1024
LEAST_STEPS = 600

Params = dict[str, np.ndarray]


def chunk_bytes(text: str | None) -> np.ndarray:
    """``[chunks, CHUNK]`` bytes covering the text; the last chunk is padded with zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    step = CHUNK - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros(count * step + OVERLAP, dtype=np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


def _start(rng: np.random.Generator) -> Params:
    codes = np.arange(256)
    embed = rng.normal(0, 0.3, (256, DIMS))
    kinds = [
        (codes >= 97) & (codes <= 122), (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57),
        codes == 32, codes >= 128,
    ]
    for i, kind in enumerate(kinds):
        embed[:, i] += kind
    return {
        "embed": embed,
        "filters": rng.normal(0, (2 / (WIDTH * DIMS)) ** 0.5, (WIDTH * DIMS, FILTERS)),
        "filter_bias": np.zeros(FILTERS),
        "hidden": rng.normal(0, (2 / FILTERS) ** 0.5, (FILTERS, HIDDEN)),
        "hidden_bias": np.zeros(HIDDEN),
        "out": rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN),
        "out_bias": np.zeros(1),
    }


def _responses(params: Params, chunks: np.ndarray) -> np.ndarray:
    """``[chunks, positions, FILTERS]`` filter responses."""
    inputs = params["embed"][chunks].reshape(len(chunks), -1)
    windows = np.lib.stride_tricks.sliding_window_view(inputs, WIDTH * DIMS, axis=1)[:, :: STRIDE * DIMS]
    positions = windows.shape[1]
    flat = windows.reshape(-1, WIDTH * DIMS) @ params["filters"]
    return flat.reshape(len(chunks), positions, FILTERS)


def _evidence(params: Params, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    seen = np.maximum(pooled + params["filter_bias"], 0)
    hidden = np.maximum(seen @ params["hidden"] + params["hidden_bias"], 0)
    return seen, hidden, hidden @ params["out"] + params["out_bias"]


def score(params: Params, texts: list[str | None]) -> np.ndarray:
    """Probability of label 1 for every whole text; memory is bounded by ``CHUNKS_AT_ONCE``."""
    totals = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    waiting: list[tuple[int, np.ndarray]] = []
    held = 0

    def settle() -> None:
        nonlocal waiting, held
        if waiting:
            owner = np.repeat([i for i, _ in waiting], [len(c) for _, c in waiting])
            pooled = _responses(params, np.concatenate([c for _, c in waiting])).max(axis=1)
            totals[:] += np.bincount(owner, _evidence(params, pooled)[2], len(texts))
            counts[:] += np.bincount(owner, minlength=len(texts))
        waiting, held = [], 0

    for i, text in enumerate(texts):
        chunks = chunk_bytes(text)
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            part = chunks[at : at + CHUNKS_AT_ONCE]
            if held + len(part) > CHUNKS_AT_ONCE:
                settle()
            waiting.append((i, part))
            held += len(part)
    settle()
    return 1 / (1 + np.exp(-np.clip(totals / counts, -30, 30)))


def fit(
    texts: list[str], labels: list[int], epochs: int = 12, chunks_per_text: int = 12, batch: int = 64,
    rate: float = 0.003, seed: int = 7,
) -> Params:
    """Learns the filters from labelled texts by Adam on the log loss.

    Each epoch draws up to ``chunks_per_text`` chunks from anywhere in each text: their mean
    evidence estimates that of the whole text.  Both classes weigh the same.  With fewer
    than one example of either class, the model answers 0.5 for every text.
    """
    rng = np.random.default_rng(seed)
    params = _start(rng)
    target = np.asarray(labels, dtype=np.float64)
    positive = target.sum()
    if positive in (0, len(target)):
        params["out"][:] = 0
        return {k: v.astype(np.float32) for k, v in params.items()}
    weight = np.where(target == 1, len(target) / positive, len(target) / (len(target) - positive)) / 2
    chunks = [chunk_bytes(t) for t in texts]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    steps = 0
    epochs = max(epochs, min(60, LEAST_STEPS * batch // len(texts)))
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        pace = rate * (1 - epoch / epochs) + rate / 20
        for at in range(0, len(order), batch):
            ids = order[at : at + batch]
            drawn = [
                c if len(c) <= chunks_per_text else c[rng.choice(len(c), chunks_per_text, replace=False)]
                for c in (chunks[i] for i in ids)
            ]
            sizes = np.array([len(c) for c in drawn])
            grads = _gradients(params, np.concatenate(drawn), sizes, target[ids], weight[ids])
            steps += 1
            for k, g in grads.items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                params[k] -= pace * (first / (1 - 0.9**steps)) / (np.sqrt(second / (1 - 0.999**steps)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in params.items()}


def _gradients(params: Params, chunks: np.ndarray, sizes: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Params:
    owner = np.repeat(np.arange(len(sizes)), sizes)
    responses = _responses({k: v.astype(np.float32) for k, v in params.items() if k in ("embed", "filters")}, chunks)
    best = responses.argmax(axis=1)
    pooled = np.take_along_axis(responses, best[:, None, :], axis=1)[:, 0]
    seen, hidden, evidence = _evidence(params, pooled)
    logit = np.bincount(owner, evidence) / sizes
    error = weight * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target) / len(sizes)
    d_evidence = (error / sizes)[owner]
    d_hidden = d_evidence[:, None] * params["out"] * (hidden > 0)
    d_seen = d_hidden @ params["hidden"].T * (seen > 0)
    # only the window with the largest response of each filter takes part
    where = best[:, :, None] * STRIDE + np.arange(WIDTH)
    codes = chunks[np.arange(len(chunks))[:, None, None], where]
    inputs = params["embed"][codes]
    d_filters = np.einsum("cf,cfwd->wdf", d_seen, inputs, optimize=True).reshape(WIDTH * DIMS, FILTERS)
    kernels = params["filters"].T.reshape(FILTERS, WIDTH, DIMS)
    d_embed = np.zeros_like(params["embed"])
    flat = codes.ravel()
    for d in range(DIMS):
        d_embed[:, d] = np.bincount(flat, (d_seen[:, :, None] * kernels[None, :, :, d]).ravel(), 256)
    return {
        "embed": d_embed, "filters": d_filters, "filter_bias": d_seen.sum(axis=0),
        "hidden": seen.T @ d_hidden, "hidden_bias": d_hidden.sum(axis=0),
        "out": hidden.T @ d_evidence, "out_bias": np.array([d_evidence.sum()]),
    }

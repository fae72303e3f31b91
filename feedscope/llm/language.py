"""Language identification with a small convolutional network over the bytes of a text.

The network looks at windows of 256 bytes. Filters of two, three and four bytes slide over a
window, each keeps its largest response, and a softmax turns the responses into one probability
per language. A filter over one-hot bytes is a sum of table rows, one per byte, so scoring is
table look-ups and additions on whole batches. A text's probabilities are the means over all of
its windows, weighted by their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.common import text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"
RESULT = "struct<lang: string, score: double>"


@dataclass
class LanguageModel:
    """Labels, filter tables by width and byte offset (256 x FILTERS each), and output layer."""

    labels: list[str]
    tables: dict[int, list[np.ndarray]]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def sample_windows(labelled: DataFrame, per_language: int = 1500) -> DataFrame:
    """About ``per_language`` rows (lang, text) of each language, one window of each text.

    ``labelled`` has columns text and lang. A row is taken if the hash of its text falls below
    its language's share, so the sample's size is bounded whatever the table's, and reruns
    take the same rows. Rows without a language or without letters are no examples.
    """
    rows = labelled.select("text", "lang").where("lang is not null and text rlike '\\\\p{L}'")
    share = {r["lang"]: per_language / r["n"]
             for r in labelled.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return rows
    draw = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) / float(1 << 20)
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    start = 1 + F.pmod(F.xxhash64("text", F.lit(2)), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    return rows.where(draw < shares[F.col("lang")]).select(
        "lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text"))


def train(examples: pd.DataFrame, epochs: int = 10, batch: int = 128, rate: float = 0.02,
          seed: int = 7) -> LanguageModel:
    """Fit the network on columns text and lang by Adam, with classes weighted equally.

    Every other example is cut to a random length, so that short texts are known too. Without
    examples the model has no labels and every prediction is undetermined.
    """
    examples = examples.sort_values(["lang", "text"], kind="stable")
    labels = sorted(examples["lang"].unique())
    rng = np.random.default_rng(seed)
    scale = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    tables = {w: [scale(256, FILTERS) for _ in range(w)] for w in WIDTHS}
    features = FILTERS * len(WIDTHS)
    model = LanguageModel(labels, tables, np.zeros(features, np.float32), scale(features, len(labels)),
                          np.zeros(len(labels), np.float32))
    if len(labels) < 2:
        return model
    known = np.searchsorted(labels, examples["lang"].to_numpy())
    data = np.zeros((len(examples), WINDOW), np.uint8)
    for i, text in enumerate(examples["text"]):
        raw = text.encode()[:WINDOW if i % 2 else int(rng.integers(12, WINDOW))]
        data[i, :len(raw)] = np.frombuffer(raw, np.uint8)
    weight = (1 / np.bincount(known))[known] * len(known) / len(labels)
    params = [*(t for w in WIDTHS for t in tables[w]), model.bias, model.out, model.out_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for rows in np.split(order, range(batch, len(order), batch)):
            step += 1
            for p, (m, v), g in zip(params, moments, _gradients(model, data[rows], known[rows], weight[rows])):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return model


def _gradients(model: LanguageModel, data: np.ndarray, known: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    n, best, top = len(data), {}, []
    for w in WIDTHS:
        valid = WINDOW - w + 1
        response = sum(model.tables[w][j][data[:, j:j + valid]] for j in range(w))
        best[w] = response.argmax(1)
        top.append(np.take_along_axis(response, best[w][:, None], 1)[:, 0])
    hidden = np.maximum(np.concatenate(top, 1) + model.bias, 0)
    slope = _softmax(hidden @ model.out + model.out_bias)
    slope[np.arange(n), known] -= 1
    slope *= (weight / n)[:, None]
    back = (slope @ model.out.T) * (hidden > 0)
    grads, column = [], np.arange(FILTERS)
    for k, w in enumerate(WIDTHS):
        mine = back[:, k * FILTERS:(k + 1) * FILTERS]
        for j in range(w):
            cell = data[np.arange(n)[:, None], best[w] + j].astype(np.intp) * FILTERS + column
            grads.append(np.bincount(cell.ravel(), mine.ravel(), 256 * FILTERS).reshape(256, FILTERS))
    return [g.astype(np.float32) for g in (*grads, back.sum(0), hidden.T @ slope, slope.sum(0))]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def window_probabilities(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Softmax outputs of byte windows (rows of WINDOW values, zeros after a text's end)."""
    n, flat = len(windows), windows.ravel().astype(np.intp)
    total, part = (np.empty((flat.size, FILTERS), np.float32) for _ in range(2))
    top = []
    for w in WIDTHS:
        np.take(model.tables[w][0], flat, axis=0, out=total, mode="clip")
        for j in range(1, w):
            np.take(model.tables[w][j], flat[j:], axis=0, out=part[:flat.size - j], mode="clip")
            total[:flat.size - j] += part[:flat.size - j]
        pooled = total.reshape(n, WINDOW, FILTERS)
        pooled[:, WINDOW - w + 1:] = -np.inf
        while pooled.shape[1] > 1:  # halves instead of one reduction: long contiguous runs
            half = pooled.shape[1] // 2
            pooled = np.maximum(pooled[:, :half], pooled[:, half:])
        top.append(pooled[:, 0])
    return _softmax(np.maximum(np.concatenate(top, 1) + model.bias, 0) @ model.out + model.out_bias)


def text_probabilities(model: LanguageModel, column: pa.Array, at_once: int = 256) -> np.ndarray:
    """One row of probabilities for each text, from all of its windows; zeros for empty texts."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    starts = offsets[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    lengths = np.minimum(offsets[owner + 1] - starts, WINDOW)
    found, span = np.zeros((len(sizes), len(model.labels))), np.arange(WINDOW)
    for i in range(0, len(owner), at_once):
        rows = slice(i, i + at_once)
        windows = np.take(data, starts[rows, None] + span, mode="clip")
        windows[span >= lengths[rows, None]] = 0
        np.add.at(found, owner[rows], window_probabilities(model, windows) * lengths[rows, None])
    return found / np.maximum(sizes, 1)[:, None]


def language(text: Column, model: LanguageModel) -> Column:
    """Column struct (lang, score) of the likeliest language of each whole text.

    Null and empty texts, and texts without any letter, have lang ``und`` and score 0.
    """
    labels = pa.array([*model.labels, UNDETERMINED], pa.string())

    @F.arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        if len(model.labels) < 2:
            best = np.zeros(len(texts), np.int64)
            score = np.full(len(texts), float(len(model.labels)))
        else:
            found = text_probabilities(model, texts)
            best, score = found.argmax(1), np.clip(found.max(1), 0, 1)
        return pa.StructArray.from_arrays([labels.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike("\\p{L}"), F.lit(False)), predict.asNondeterministic()(text)).otherwise(nothing)

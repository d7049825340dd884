"""A text classifier of learned word and character n-gram vectors.

A document is the average of the vectors of its words, pairs of neighbouring words and
three-byte sequences, which are told apart by a hash.  A pair's hash is that of the
difference of its words, so all words said twice in a row share a vector; a softmax layer turns it into class probabilities.  Vectors and
layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstream.llm.text import WHITE_SPACE, find_words, mix, text_bytes, text_chunks

#: Number of vectors; n-grams of equal hash share one.
VECTORS = 1 << 15

Batches = Iterator[pa.RecordBatch]


class Model(NamedTuple):
    """The trained classifier, folded to what scoring needs: each n-gram's part in the odds, and the bias."""

    odds: np.ndarray
    bias: float


def train(docs: DataFrame, labels: DataFrame, most: int = 6000, dimensions: int = 16, epochs: int = 15, seed: int = 7) -> Model:
    """Train on the texts of ``docs`` that ``labels`` has a ``label`` (0 or 1) for, by ``doc_id``.

    At most ``most`` labels are used, those with the smallest hash of their ``doc_id``, so the
    choice is the same on every run.  Other labels, null ones too, are left out; a null text is
    an empty one.  Without any labels the model gives every text a score of a half.
    """
    chosen = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "label").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows = texts.mapInArrow(_counts, "label int, grams binary, shares binary").collect()
    rows.sort(key=lambda r: (r.grams, r.shares, r.label))
    return _fit(rows, dimensions, epochs, seed)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every row.

    An empty or null text, which has no n-grams, gets the model's bias alone.
    """

    def scored(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunks(batch):
                total = np.zeros(rows.num_rows)
                count = np.zeros(rows.num_rows)
                for found, first, last in _grams(rows.column("text")):
                    sums = np.concatenate([[0.0], np.cumsum(model.odds[found], dtype=np.float64)])
                    total += sums[last] - sums[first]
                    count += last - first
                odds = np.clip(total / np.maximum(count, 1) + model.bias, -50, 50)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vector numbers of all words, word pairs and three-byte sequences, each with every text's first and end."""
    words = find_words(column, WHITE_SPACE)
    first, last = words.first[:-1], words.first[1:]
    yield (words.hash & np.uint64(VECTORS - 1)).astype(np.int64), first, last
    pairs = (mix(np.diff(words.hash)) & np.uint64(VECTORS - 1)).astype(np.int64)
    yield pairs, np.minimum(first, len(pairs)), np.minimum(last - (last > first), len(pairs))
    data, offsets = text_bytes(column)
    code = data.astype(np.uint32)
    code = code[:-2] | code[1:-1] << np.uint32(8) | code[2:] << np.uint32(16)
    code = (code * np.uint32(2654435761)) >> np.uint32(17)
    first = np.minimum(offsets[:-1], len(code))
    yield code, first, np.maximum(np.minimum(offsets[1:] - 2, len(code)), first)


def _counts(batches: Batches) -> Batches:
    """Of each text, its n-grams and their shares."""
    for batch in batches:
        for rows in text_chunks(batch):
            kinds = list(_grams(rows.column("text")))
            found, shares = [], []
            for i in range(rows.num_rows):
                n = sum(np.bincount(grams[first[i] : last[i]], minlength=VECTORS) for grams, first, last in kinds)
                own = np.flatnonzero(n)
                found.append(own.astype(np.uint16).tobytes())
                shares.append((n[own] / max(n.sum(), 1)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(found, pa.binary()), pa.array(shares, pa.binary())], ["label", "grams", "shares"])


def _fit(rows: list, dimensions: int, epochs: int, seed: int) -> Model:
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (VECTORS, dimensions)).astype(np.float32)
    layer = np.zeros((dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    grams = [np.frombuffer(r.grams, np.uint16) for r in rows]
    shares = [np.frombuffer(r.shares, np.float32) for r in rows]
    labels = np.array([r.label for r in rows], np.int64)
    size = 64
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for chosen in np.split(random.permutation(len(rows)), range(size, len(rows), size)):
            if not len(chosen):
                continue
            texts = np.zeros((len(chosen), VECTORS), np.float32)
            for k, i in enumerate(chosen):
                texts[k, grams[i]] = shares[i]
            mean = texts @ vectors
            logits = mean @ layer + bias
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(chosen)), labels[chosen]] -= 1
            wrong /= len(chosen)
            back = wrong @ layer.T
            layer -= 2 * rate * (mean.T @ wrong)
            bias -= 0.5 * rate * wrong.sum(axis=0)
            vectors -= 200 * rate * (texts.T @ back)
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))

"""A small convolutional network over the bytes of a text, in numpy, that tells good prose from junk.

Learned filters slide over overlapping chunks that cover the whole text; each filter's strongest
response in a chunk counts, and the chunks' mean evidence gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.llm.text import add_row_results, utf8

CHUNK = 512  # bytes
WIDTH = 8  # bytes under a filter; chunks overlap by as many
STRIDE = 2
EMBEDDING = 8
FILTERS = 32
CHUNKS_AT_ONCE = 256
SAMPLE_TEXTS = 3000  # labelled texts learnt from, at most
SAMPLE_CHUNKS = 40_000  # and chunks of them
EPOCHS = 4
RATE = 0.003


@dataclass
class ByteNetwork:
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls) -> ByteNetwork:
        r = np.random.default_rng(11)
        shapes = (256, EMBEDDING), (EMBEDDING * WIDTH, FILTERS), (FILTERS,), (FILTERS,), (1,)
        scales = 0.5, 0.18, 0.0, 0.1, 0.0
        return cls(*((r.standard_normal(shape) * scale).astype(np.float32) for shape, scale in zip(shapes, scales)))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.weights, self.offset]

    def respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evidence of each chunk, each filter's strongest response in it, and where that was."""
        embedded = self.embedding[chunks]
        windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH, axis=1)[:, ::STRIDE]
        flat = windows.transpose(0, 1, 3, 2).reshape(-1, WIDTH * EMBEDDING)
        responses = (flat @ self.filters).reshape(len(chunks), -1, FILTERS)
        places = responses.argmax(axis=1)
        best = np.take_along_axis(responses, places[:, None], axis=1)[:, 0] + self.bias
        best = np.maximum(best, 0)
        return best @ self.weights + self.offset, best, places

    def gradients(self, chunks: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        evidence, best, places = self.respond(chunks)
        error = ((1 / (1 + np.exp(-evidence)) - labels) * importance / len(chunks)).astype(np.float32)
        through = error[:, None] * self.weights * (best > 0)
        at = places[:, :, None] * STRIDE + np.arange(WIDTH)
        seen = chunks[np.arange(len(chunks))[:, None, None], at]
        inputs = self.embedding[seen].reshape(len(chunks), FILTERS, -1)
        embedding = np.zeros_like(self.embedding)
        back = through[:, :, None] * self.filters.T
        np.add.at(embedding, seen.ravel(), back.reshape(-1, EMBEDDING))
        return [embedding, np.einsum("nf,nfi->if", through, inputs), through.sum(0), error @ best, error.sum(keepdims=True)]

    def probability(self, texts: list[bytes]) -> np.ndarray:
        """Per text, the mean evidence of all its chunks as a probability."""
        total, counts, held, owners = np.zeros(len(texts)), np.zeros(len(texts)), [], []

        def settle() -> None:
            if held:
                total[:] += np.bincount(owners, self.respond(np.array(held))[0], len(texts))
                held.clear()
                owners.clear()

        for i, text in enumerate(texts):
            for chunk in chunks_of(text):
                held.append(chunk)
                owners.append(i)
                counts[i] += 1
                if len(held) == CHUNKS_AT_ONCE:
                    settle()
        settle()
        return 1 / (1 + np.exp(-np.clip(total / counts, -30, 30)))


def chunks_of(text: bytes) -> Iterator[np.ndarray]:
    """Overlapping chunks that cover the text; the last one ends with it, a short text is filled up."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(1, len(data) - WIDTH), CHUNK - WIDTH):
        part = data[max(0, min(start, len(data) - CHUNK)) :][:CHUNK]
        yield part if len(part) == CHUNK else np.concatenate([part, np.zeros(CHUNK - len(part), np.uint8)])


def fit(chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
    """Learns from labelled chunks by Adam, both labels weighing the same."""
    network, r = ByteNetwork.new(), np.random.default_rng(5)
    if len(set(labels.tolist())) < 2:
        network.weights[:] = 0
        network.offset[:] = 0 if not len(labels) else 4 * labels[0] - 2
        return network
    importance = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    step = 0
    for _ in range(EPOCHS):
        order = r.permutation(len(chunks))
        for k in range(0, len(order), 64):
            part, step = order[k : k + 64], step + 1
            found = network.gradients(chunks[part], labels[part], importance[part])
            for parameter, gradient, (mean, square) in zip(network.parameters(), found, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                parameter -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> ByteNetwork:
    """The network fitted on a sample of the labelled texts: at most 3,000 of them and 40,000 chunks.

    The sample is drawn by hashed key. Null keys, labels and texts are left out; without both
    labels in the sample every text scores alike.
    """
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).dropna().join(F.broadcast(drawn), "id")
    pieces = texts.select("id", "label", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))))
    sample = pieces.orderBy(F.xxhash64("id", "pos"), "id", "pos").limit(SAMPLE_CHUNKS).toArrow()
    chunks = [next(chunks_of(piece[:CHUNK])) for piece in utf8(sample["col"].combine_chunks())]
    return fit(np.array(chunks, np.uint8).reshape(-1, CHUNK), sample["label"].to_numpy())


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that its text is good.

    The whole text counts. A null text scores like the empty one. A column of ``docs`` named
    ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def rows(texts: pa.Array) -> Iterator[tuple]:
        return ((p,) for p in shared.value.probability(utf8(texts)).tolist())

    return add_row_results(docs, text, {"score": "double"}, rows)

"""Quality scores by nearest-neighbour voting in a latent semantic space.

A text is described by how often hashed pairs of characters occur in it, weighted by
how rare they are in the sample, and by how much of it repeats: distinct words,
neighbouring equal words and distinct lines. The strongest directions of a labelled
sample (a truncated singular value decomposition) turn that into a short vector. The
labelled vectors, a bounded number, are broadcast; each text is compared with all of
them by exact cosine products, block by block, and the nearest ones vote with weights
that grow with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.batches import map_rows
from starlayer.llm.subwords import collect_features, labelled_sample, sequence_counts

_BITS = 11


def text_features(text: bytes) -> np.ndarray:
    """Root frequencies of hashed character pairs, then three shares of repetition."""
    counts = sequence_counts(text, _BITS, (2,))
    words, lines = text.split(), text.split(b"\n")
    n = len(words) or 1
    repeats = [
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
    ]
    return np.append(np.sqrt(counts / max(1, counts.sum())), repeats).astype(np.float32)


@dataclass
class QualityVotes:
    """Labelled latent vectors and what is needed to place a text among them."""

    weights: np.ndarray
    centre: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, features: np.ndarray, labels: list, dimensions: int, neighbours: int) -> QualityVotes:
        shares = (features > 0).mean(axis=0)
        weights = np.log(1 / np.maximum(shares, 1e-3)) + 0.1
        weights[1 << _BITS :] = 1.0
        weighted = features * weights
        centre = weighted.mean(axis=0)
        _, directions = np.linalg.eigh((weighted - centre).T @ (weighted - centre))
        model = cls(weights, centre, directions[:, -dimensions:].astype(np.float32), None, np.asarray(labels, np.float32), neighbours)
        model.vectors = model.place(features)
        return model

    def place(self, features: np.ndarray) -> np.ndarray:
        latent = ((features * self.weights - self.centre) @ self.directions).astype(np.float32)
        return latent / (np.linalg.norm(latent, axis=1, keepdims=True) + 1e-9)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among each row's neighbours."""
        similar = self.place(features) @ self.vectors.T
        k = min(self.neighbours, similar.shape[1])
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(similar, nearest, axis=1).clip(0) ** 4 + 1e-9
        return (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)


def score_quality(
    documents: DataFrame,
    labelled: DataFrame,
    key: Column,
    per_label: int = 1500,
    dimensions: int = 32,
    neighbours: int = 15,
    threshold: float = 0.7,
) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 is likelier) and ``predicted`` (1 if the
    score reaches ``threshold``) to ``doc_id`` of every document.

    ``labelled`` has ``text`` and ``quality`` (0 or 1); at most ``per_label`` rows of each
    label, picked by the hash of ``key``, are used. NULL and empty texts are scored as
    texts without any word. Without labelled rows every score is 0.5.
    """
    features, labels = collect_features(labelled_sample(labelled.where("text IS NOT NULL"), "quality", key, per_label), "quality", text_features)
    model = QualityVotes.fit(features, labels, dimensions, neighbours) if labels else None
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(ids, texts):
        votes = shared.value
        found = np.full(len(ids), 0.5)
        if votes is not None:
            found = votes.scores(np.array([text_features(t or b"") for t in texts]))
        for doc_id, value in zip(ids, found.clip(0, 1).tolist(), strict=True):
            yield doc_id, value, int(value >= threshold)

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(rows, score, f"doc_id {kind}, score double, predicted int")

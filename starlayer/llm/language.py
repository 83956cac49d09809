"""Language identification with averaged subword embeddings.

Each hashed character sequence of three or four bytes has an embedding. A text is the
average of the embeddings of its sequences, and a linear softmax over that average gives
the languages' probabilities. Embeddings and softmax are trained together by stochastic
gradient descent on a bounded labelled sample. A fifth of the sample is held back to
calibrate the model: a temperature makes its probabilities honest, and a text is rejected
if its probability lies clearly below those of the rightly recognised texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.batches import add_columns
from starlayer.llm.subwords import collect_features, labelled_sample, sequence_counts
from starlayer.llm.words import FOLD

UNKNOWN = "und"
_BITS = 12


def subword_shares(text: bytes) -> np.ndarray:
    counts = sequence_counts(b" " + text.translate(FOLD) + b" ", _BITS, (3, 4))
    return (counts / max(1, counts.sum())).astype(np.float32)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode("utf-8", "replace")))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    #: The product of embeddings and softmax weights: what a sequence adds to each logit.
    table: np.ndarray
    bias: np.ndarray
    least: float

    @classmethod
    def fit(
        cls, shares: np.ndarray, labels: list[str], dimensions: int, epochs: int, rate: float, seed: int = 5
    ) -> LanguageModel:
        languages = sorted(set(labels))
        target = np.searchsorted(languages, labels)
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(target))
        held, train = order[: len(order) // 5], order[len(order) // 5 :]
        embeddings = draw.normal(0, 1, (shares.shape[1], dimensions)).astype(np.float32)
        weights = np.zeros((dimensions, len(languages)), np.float32)
        bias = np.zeros(len(languages), np.float32)
        # A sequence is a small share of a text, so its embedding takes larger steps.
        spread = 1 / max(1e-9, float((shares**2).sum(axis=1).mean()))
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for rows in np.array_split(draw.permutation(train), max(1, len(train) // 32)):
                average = shares[rows] @ embeddings
                error = _softmax(average @ weights + bias)
                error[np.arange(len(rows)), target[rows]] -= 1
                error /= max(1, len(rows))
                gradient = shares[rows].T @ (error @ weights.T)
                weights -= step * average.T @ error
                embeddings -= step * spread * gradient
                bias -= 0.01 * step * error.sum(axis=0)
        model = cls(languages, embeddings @ weights, bias, 0.0)
        model._calibrate(shares[held], target[held])
        return model

    def _calibrate(self, shares: np.ndarray, target: np.ndarray) -> None:
        if not len(target):
            return
        logits = shares @ self.table + self.bias
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(target)), target] + 1e-12).mean()
        temperature = min(np.geomspace(0.25, 4, 33), key=loss)
        self.table, self.bias = self.table / temperature, self.bias / temperature
        sure = _softmax(logits / temperature)
        right = sure.max(axis=1)[sure.argmax(axis=1) == target]
        # Halfway between the least sure right answer and a blind guess.
        chance = 1 / len(self.languages)
        self.least = chance + max(0.0, float(right.min(initial=1.0)) - chance) / 2

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sure = _softmax(np.array([subword_shares(t) for t in texts]) @ self.table + self.bias)
        return sure.argmax(axis=1), sure.max(axis=1)


def identify_language(
    documents: DataFrame,
    labelled: DataFrame,
    key: Column,
    per_label: int = 800,
    dimensions: int = 16,
    epochs: int = 12,
    rate: float = 2.0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Per document: the ``carry`` columns, ``lang_pred``, ``score`` (its probability) and ``rejected``.

    ``labelled`` has ``text`` and ``lang``; at most ``per_label`` rows of each language,
    picked by the hash of ``key``, are used. A text that is NULL or has no letter is
    ``und`` with score 0, and rejected. Without labelled rows every text is ``und``.
    """
    sample = labelled_sample(labelled.where("text IS NOT NULL"), "lang", key, per_label)
    shares, labels = collect_features(sample, "lang", subword_shares)
    model = LanguageModel.fit(shares, labels, dimensions, epochs, rate) if labels else None
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts):
        known = shared.value
        places, sure = known.predict([t or b"" for t in texts]) if known else ([0] * len(texts), [0.0] * len(texts))
        for text, place, score in zip(texts, places, sure, strict=True):
            if known is None or not has_letter(text):
                yield UNKNOWN, 0.0, True
            else:
                yield known.languages[place], float(score), bool(score < known.least)

    schema = "lang_pred string, score double, rejected boolean"
    return add_columns(documents, {"text": F.col("text").cast("binary")}, predict, schema, carry)

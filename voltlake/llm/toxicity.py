"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's score is a logistic function of its words, and a document is toxic
if any of its sentences is: noisy-or combines the sentence scores. Training
sees document labels only, yet the model can point to the sentences at fault.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.llm.shared import map_texts

SENTENCE = re.compile(r"[^.!?\n]+")
EDGES = "\"'`´,;:()[]{}<>«»“”‘’¿¡-–—*_"
# Letters at a word's start that count as a feature of their own, for inflected forms.
STEM = 5
FOLDS = 5
TRAINING_DOCS = 12_000
# Documents that training works through at once, which bounds its memory.
PART_DOCS = 500
WORDS_KEPT = 300_000


@dataclass
class SentenceModel:
    """Word and stem weights and the score of an empty sentence, on the logistic scale."""

    weights: dict[str, float]
    bias: float


def features(word: str) -> tuple[str, ...]:
    word = word.lower().strip(EDGES)
    return (word, word[:STEM] + "*") if len(word) >= STEM else (word,)


def held_out(key: Column) -> Column:
    """A fixed fifth of the documents, which training never sees."""
    return F.crc32(key.cast("string").cast("binary")) % FOLDS == 0


def training_sample(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> list[tuple[str, int]]:
    """At most ``limit`` labelled texts outside the held-out fifth, the same ones in every run."""
    labelled = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "toxic").limit(limit)
    return [(r["text"] or "", r["toxic"]) for r in docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id", "text", "toxic").collect()]


class Part:
    """Some training documents as numbers: the features of each sentence, and each sentence's document."""

    def __init__(self, sample: list[tuple[str, int]], number: dict[str, int]):
        """``number`` gives every feature its number and grows with new ones."""
        columns, sizes, doc_of = array("i"), array("i"), array("i")
        known: dict[str, list[int]] = {}
        for d, (text, _) in enumerate(sample):
            for sentence in SENTENCE.findall(text):
                found = set()
                for word in set(sentence.split()):
                    if word not in known:
                        known[word] = [number.setdefault(f, len(number)) for f in features(word)]
                    found.update(known[word])
                columns.extend(sorted(found))
                sizes.append(len(found))
                doc_of.append(d)
        self.columns, self.doc_of = np.array(columns, np.int32), np.array(doc_of, np.int32)
        self.sentence_of = np.repeat(np.arange(len(sizes), dtype=np.int32), np.array(sizes, np.int32))
        self.toxic = np.array([y for _, y in sample], bool)

    def docs_with(self, n_features: int) -> np.ndarray:
        """The number of documents that have each feature."""
        pairs = np.unique(self.doc_of[self.sentence_of].astype(np.int64) * n_features + self.columns)
        return np.bincount(pairs % max(1, n_features), minlength=n_features)

    def keep(self, wanted: np.ndarray) -> None:
        kept = wanted[self.columns]
        self.columns, self.sentence_of = self.columns[kept], self.sentence_of[kept]

    def gradient(self, values: np.ndarray) -> np.ndarray:
        """Slope of the noisy-or likelihood by every weight and the bias."""
        logits = values[-1] + np.bincount(self.sentence_of, values[self.columns], len(self.doc_of))
        clean = np.bincount(self.doc_of, np.logaddexp(0, logits), len(self.toxic))  # -log of the chance that no sentence is toxic
        slope = np.where(self.toxic, -1 / np.maximum(np.expm1(np.minimum(clean, 50)), 1e-6), 1.0)
        by_sentence = slope[self.doc_of] / (1 + np.exp(-np.clip(logits, -50, 50)))
        return np.append(np.bincount(self.columns, by_sentence[self.sentence_of], len(values) - 1), by_sentence.sum())


def fit(sample: list[tuple[str, int]], rounds: int = 150, sparsity: float = 2e-4, least_docs: int = 3) -> SentenceModel:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    Features seen in fewer than ``least_docs`` documents are left out, and
    ``sparsity`` pulls the weights of words that tell nothing to zero. Without
    positive examples every document scores near zero.
    """
    number: dict[str, int] = {}
    parts = [Part(sample[i : i + PART_DOCS], number) for i in range(0, len(sample), PART_DOCS)]
    frequent = sum((p.docs_with(len(number)) for p in parts), np.zeros(len(number), np.int64)) >= least_docs
    for part in parts:
        part.keep(frequent)
    values = np.zeros(len(number) + 1)  # the last one is the bias
    values[-1] = -6.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        gradient = sum((p.gradient(values) for p in parts), np.zeros_like(values)) / max(1, len(sample))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        rate = 0.2 / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        values -= rate * mean / (1 - 0.9**step)
        values[:-1] = np.sign(values[:-1]) * np.maximum(np.abs(values[:-1]) - sparsity * rate[:-1], 0)
        values[-1] = min(values[-1], -3.0)
    return SentenceModel({f: float(values[i]) for f, i in number.items() if frequent[i] and values[i]}, float(values[-1]))


class WordScores(dict):
    """Weights of words as they are written, filled in as they turn up."""

    def __init__(self, model: SentenceModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > WORDS_KEPT:
            self.clear()
        self[word] = value = sum(self.model.weights.get(f, 0.0) for f in features(word))
        return value


def score_documents(docs: DataFrame, model: SentenceModel, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by its score and the character ranges of offending sentences.

    An empty or null text scores 0.
    """

    def make():
        weight = WordScores(model).__getitem__

        def run(texts: list[str]) -> list[list]:
            scores, spans = [], []
            for t in texts:
                sums = np.array([sum(map(weight, set(s.split()))) for s in SENTENCE.findall(t)])
                chances = 1 / (1 + np.exp(-np.clip(sums + model.bias, -50, 50)))
                score = float(1 - np.prod(1 - chances))
                scores.append(score)
                at_fault = chances >= min(0.5, chances.max(initial=1)) if score >= 0.5 else []
                found = zip(SENTENCE.finditer(t), at_fault, strict=True) if len(at_fault) else ()
                spans.append(",".join(f"{m.start()}:{m.end()}" for m, hit in found if hit))
            return [scores, spans]

        return run

    return map_texts(docs, text, make, [T.StructField("score", T.DoubleType()), T.StructField("offending", T.StringType())])

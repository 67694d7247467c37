"""Text quality learned from trusted good documents and unlabelled text only.

Bad documents need not be labelled: the classifier minimises the non-negative
unbiased risk of positive-unlabelled learning. With the share ``prior`` of good
documents in the unlabelled text, the risk on bad ones is what the unlabelled
text costs when called bad, less what its good part costs; that difference is
kept from falling below zero, which would mean over-fitting. The prior is
estimated first, as the smallest ratio between the shares of unlabelled and of
trusted texts that a rough classifier ranks above a cut.

A text is described by how often its characters' kinds follow each other
(letters, capitals, digits, each sign, ...) and how often a word repeats the
one before. Whole texts count. Null and empty texts have no such signs and get
the score of an all-zero description.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.examples import sample_examples
from shoplens.llm.text import fold, utf8

KINDS = 38


def byte_kinds() -> np.ndarray:
    """Small letter, capital, digit, space, line break or other control, beyond ASCII, and every ASCII sign its own."""
    kind = np.full(256, 5, dtype=np.int64)
    kind[:32], kind[127] = 4, 4
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    kind[signs] = 6 + np.arange(len(signs))
    for kinds, first, last in ((0, "a", "z"), (1, "A", "Z"), (2, "0", "9"), (3, " ", " ")):
        kind[ord(first) : ord(last) + 1] = kinds
    return kind


KIND = byte_kinds()


def describe(text: bytes) -> np.ndarray:
    """Square roots of the shares of each pair of neighbouring kinds and of repeated neighbouring words."""
    kinds = KIND[np.frombuffer(text, dtype=np.uint8)]
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    words = text.split()
    again = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    return np.sqrt(np.append(pairs / max(1, len(kinds) - 1), again))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, described: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(described @ self.weights + self.bias, -50, 50)))


def descend(good: np.ndarray, mixed: np.ndarray, prior: float | None, rounds: int, seed: int = 5) -> tuple[np.ndarray, float]:
    """Logistic weights by Adam: with a prior by the non-negative risk, without one by telling the two sets apart."""
    rng = np.random.default_rng(seed)
    x = np.zeros(good.shape[1] + 1)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    good, mixed = (np.column_stack([a, np.ones(len(a), dtype=a.dtype)]) for a in (good, mixed))
    for step in range(1, rounds + 1):
        p = good[rng.integers(0, len(good), 512)]
        u = mixed[rng.integers(0, len(mixed), 1024)]
        p_up, u_up = (1 / (1 + np.exp(-np.clip(a @ x.astype(a.dtype), -50, 50))) for a in (p, u))
        called_good = p.T @ (p_up - 1) / len(p)
        if prior is None:
            slope = called_good + u.T @ u_up / len(u)
        else:
            cost = lambda up: -np.log(np.clip(1 - up, 1e-12, 1)).mean()
            rest = u.T @ u_up / len(u) - prior * p.T @ p_up / len(p)
            slope = prior * called_good + rest if cost(u_up) >= prior * cost(p_up) else -rest
        slope = slope + 1e-4 * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        x -= 0.05 * (1 - 0.9 * step / rounds) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return x[:-1], float(x[-1])


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in ``mixed``; each half is judged by the classifier of the other."""
    ratios = []
    for half in (0, 1):
        weights, _ = descend(good[half::2], mixed[half::2], None, 300)
        p, u = good[1 - half :: 2] @ weights, mixed[1 - half :: 2] @ weights
        cuts = np.quantile(p, np.linspace(0.02, 0.5, 25))  # at least half of the good ones lie above
        ratios.append(min(((u >= c).mean() / (p >= c).mean() for c in cuts), default=1.0))
    return float(np.clip(np.mean(ratios), 0.01, 0.99))


def fit_quality(good: list[bytes], mixed: list[bytes], rounds: int = 1500) -> QualityModel:
    """Fit on trusted good texts and unlabelled ones; without enough of either, all texts score one half."""
    if len(good) < 2 or len(mixed) < 2:
        return QualityModel(np.zeros(KINDS * KINDS + 1), 0.0, 0.5)
    p, u = (np.array([describe(t).astype(np.float32) for t in texts]) for texts in (good, mixed))
    scale = np.sqrt((p.var(axis=0) + u.var(axis=0)) / 2) + np.float32(0.02)
    p /= scale
    u /= scale
    prior = estimate_prior(p, u)
    weights, bias = descend(p, u, prior, rounds)
    return QualityModel(weights / scale, bias, prior)


def quality_model(docs: DataFrame, labels: DataFrame, held_out: int = 2, folds: int = 4, sample: int = 4000) -> QualityModel:
    """Fit on bounded samples: at most ``sample`` documents labelled good and about twice as many of any kind.

    Documents of fold ``held_out`` lend neither labels nor text.
    """
    open_docs = docs.where(fold("doc_id", folds) != held_out)
    good = sample_examples(open_docs, labels.where("quality = 1"), "quality", sample).texts
    share = min(1.0, 2 * sample / max(1, docs.count()))
    mixed = (
        open_docs.where(f"pmod(xxhash64(doc_id, 3), 1000000) < {share * 1_000_000}")
        .select(F.expr("CAST(coalesce(text, '') AS BINARY)").alias("text"))
        .limit(3 * sample)
    )
    return fit_quality(good, sorted(bytes(r.text) for r in mixed.collect()))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "quality") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, the chance that a text is good; replaces a column of that name."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = np.zeros(len(column))
            for i, value in enumerate(utf8(column)):
                found[i] = model.scores(describe(value))
            yield pa.array(found)

    return docs.withColumn(score, F.arrow_udf(run, "double")(F.col(text)))

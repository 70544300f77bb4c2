"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, followed
by a linear softmax. The model is trained by stochastic gradient descent in
numpy on a bounded sample of labelled texts, about ``SAMPLE`` in all and as
many of each language where it has them; a few words from each text join it as
a short text of their own. A part of the sample is held back: it sets the
temperature that makes scores honest probabilities and the score below which a
prediction is rejected.

Averages and the linear layer commute, so a trained model is one small table of
scores per n-gram hash, and prediction adds up rows of that table over the
whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra.llm.blocks import by_slices

SAMPLE = 4000  # labelled texts to learn from, expected number
BUCKETS = 1 << 16
SIZES = (2, 4)  # bytes per n-gram
WIDTH = 16
EPOCHS = 4
RATE = 0.2
SEED = 11
HELD_BACK = 5  # every fifth text of the sample calibrates
PIECE_WORDS = 6  # longest short text
REJECTED_SHARE = 0.002  # of the held-back texts, lowest scores
UNKNOWN = "und"
PREDICTED_BYTES = 250_000  # text looked at together; its n-grams take some sixty times as much

# Letters as they are (A-Z lowered), everything else in ASCII as a space.
FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint8)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, size by size, and each text's first byte.

    Spaces behind every text keep n-grams from reaching into the next one.
    """
    blocks = [(t or "").encode() + b"    " for t in texts]
    data = FOLD[np.frombuffer(b"".join(blocks), np.uint8)].astype(np.uint32)
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    hashes, value = [], data
    for size in range(2, max(SIZES) + 1):
        value = (value << 8) | np.append(data[size - 1 :], np.full(size - 1, 32, np.uint32))
        if size in SIZES:
            hashes.append(((value * np.uint32(2654435761) + np.uint32(size)) * np.uint32(2246822519)) >> 16)
    return np.stack(hashes), starts


@dataclass
class LanguageModel:
    """A trained model: ``table`` holds calibrated scores by n-gram hash and language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least_score: float

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        hashes, starts = ngrams(texts)
        sums = sum(np.add.reduceat(self.table[h], starts, axis=0, dtype=np.float64) for h in hashes)
        sizes = np.diff(np.append(starts, hashes.shape[1])) * len(hashes)
        return softmax(sums / sizes[:, None] + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit embeddings and softmax on labelled texts, then calibrate."""
    random = np.random.default_rng(SEED)
    pieces = []
    for text in texts:
        words = text.split()
        start = random.integers(max(1, len(words) - PIECE_WORDS))
        pieces.append(" ".join(words[start : start + random.integers(1, PIECE_WORDS + 1)]))
    languages = sorted(set(labels))
    target = np.tile(np.searchsorted(languages, labels), 2)
    bags, n_texts, texts = [], len(texts), texts + pieces
    for text in texts:
        found, counts = np.unique(ngrams([text])[0], return_counts=True)
        bags.append((found, (counts / counts.sum()).astype(np.float32)))
    embedding = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weights = np.zeros((WIDTH, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    held = np.arange(len(texts)) % n_texts % HELD_BACK == 0
    fit = np.flatnonzero(~held if n_texts > 1 else held)
    held = np.flatnonzero(held)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(fit):
            found, share = bags[i]
            mean = share @ embedding[found]
            slope = softmax((mean @ weights + bias)[None])[0]
            slope[target[i]] -= 1
            back = weights @ slope
            weights -= rate * np.outer(mean, slope)
            bias -= 0.1 * rate * slope
            # Shares are small, so embeddings take steps as large as one n-gram's.
            embedding[found] -= rate * np.outer(share / share.max(), back)
    table = embedding @ weights
    scores = np.array([bags[i][1] @ table[bags[i][0]] + bias for i in held], np.float64)

    # One more error than seen keeps a faultless sample from claiming certainty.
    hoped = np.full(scores.shape, 1 / (len(held) + 1) / len(languages))
    hoped[np.arange(len(held)), target[held]] += 1 - 1 / (len(held) + 1)

    def loss(heat: float) -> float:
        return -(hoped * np.log(softmax(scores / heat) + 1e-12)).sum(axis=1).mean()

    heat = min(np.geomspace(0.05, 20, 60), key=loss)
    least = np.quantile(softmax(scores / heat).max(axis=1), REJECTED_SHARE)
    return LanguageModel(languages, (table / heat).astype(np.float32), bias / heat, float(least))


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Train on a bounded sample of the rows that have a label and a letter.

    Ids only decide which rows are in the sample: those with the lowest hashes,
    about ``SAMPLE`` divided by the number of languages for each. A table without
    rows gives a model that knows no language.
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}  # one row per language
    if not sizes and labelled.isEmpty():
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    if not sizes:
        raise ValueError("no labelled rows to learn languages from")
    draw = F.shiftrightunsigned(F.xxhash64(id_col), 11) / float(1 << 53)
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, SAMPLE / len(sizes) / n)])
    sample = (
        rows.where((draw < shares[F.col(label_col)]) & F.col(text_col).rlike(r"\p{L}"))
        .select(F.xxhash64(id_col).alias("order"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
        .toPandas()
        .sort_values(["order", "text"])
    )
    if sample.empty:
        raise ValueError("no labelled rows with letters to learn languages from")
    return train(sample["text"].tolist(), sample["label"].tolist())


def predict(text: Column, model: LanguageModel) -> Column:
    """``lang``, ``score`` (0 to 1) and ``accepted`` of a text column.

    Null texts and those without a letter are ``und`` with score 0, and
    rejected like all texts whose best score is below the calibrated limit. A model
    that knows no language finds all texts ``und``.
    """

    def best(texts: list[str | None]) -> pa.Array:
        chance = model.probabilities(texts)
        top = chance.argmax(axis=1)
        score = chance[np.arange(len(top)), top]
        return pa.StructArray.from_arrays(
            [pa.array(np.array(model.languages, object)[top], pa.string()), pa.array(score, pa.float64()), pa.array(score >= model.least_score)],
            ["lang", "score", "accepted"],
        )

    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def compute(column: pa.Array) -> pa.Array:
        return by_slices(column, best, kind, PREDICTED_BYTES)

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return nothing
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, compute(text)).otherwise(nothing)

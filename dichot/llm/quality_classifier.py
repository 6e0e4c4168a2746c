"""A quality classifier learned from trusted good documents and unlabelled ones.

Bad documents are too varied to collect, so learning needs none. With the share of good documents p, the risk
of calling a good one bad comes from the trusted ones; the risk of calling a bad one good is that of the
unlabelled documents less p times that of the trusted ones. On a finite sample this difference can fall below
zero, which means overfitting; it is then held at zero and the step is reversed (the non-negative risk).

The model is additive: each measure of a text is cut into bands, and each band has a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dichot.llm.storage import stored
from dichot.llm.text import Words, slices

_CLASSES = {
    "digit": b"0123456789", "capital": bytes(range(65, 91)), "newline": b"\n", "stop": b".", "comma": b",",
    "exclamation": b"!", "mark": b"?;:'\"-()", "symbol": b"#*$%&|<>@^~_=+\\/{}[]`", "beyond_ascii": bytes(range(128, 256)),
}
MEASURES = ("words", "word_length", "distinct_words", "repeats_previous", "distinct_pairs", *_CLASSES)
_MEMBERS = np.stack([np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in _CLASSES.values()], 1).astype(float)


def measures(texts: pa.Array) -> np.ndarray:
    """MEASURES of each text: counts of words, then shares of its words, and bytes of each class per word."""
    words = Words(texts, caseless=True)
    n = len(texts)
    counts = np.maximum(words.counts, 1)
    doc = np.repeat(np.arange(n), words.counts)

    def distinct(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(owner)]
        return np.bincount(owner[new], minlength=n)

    at, pairs = words.windows(2)
    same = words.hashes[at] == words.hashes[at + 1]
    byte = np.repeat(np.arange(n) * 256, np.diff(words.offsets)) + words.data
    classes = np.bincount(byte, minlength=n * 256).reshape(n, 256) @ _MEMBERS
    return np.column_stack([
        np.log1p(words.counts),
        np.bincount(doc, words.ends - words.starts, n) / counts,
        distinct(doc, words.hashes) / counts,
        np.bincount(doc[at], same, n) / counts,
        distinct(doc[at], pairs) / counts,
        classes / counts[:, None],
    ])


#: The part of the estimated bad documents that is called bad; the rest stays good, being in doubt.
CERTAIN = 0.97
#: Shares of all documents between which bands are cut. The outermost values matter most, so the last bands are narrow.
SHARES = sorted([*(k / 16 for k in range(1, 16)), 0.01, 0.03, 0.97, 0.99])
#: Quantiles over all documents are off by one in this many of them at most.
ACCURACY = 10_000


@dataclass
class QualityModel:
    """Cuts of each measure, and the weight of each band between them."""

    cuts: np.ndarray
    weights: np.ndarray
    bias: float

    def bands(self, values: np.ndarray) -> np.ndarray:
        own = np.stack([np.searchsorted(c, v) for c, v in zip(self.cuts, values.T, strict=True)], 1)
        return own + np.arange(len(self.cuts)) * (self.cuts.shape[1] + 1)

    def ranks(self, values: np.ndarray) -> np.ndarray:
        return self.weights[self.bands(values)].sum(axis=1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.ranks(values) + self.bias)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, cuts: np.ndarray, steps: int = 1_200, rate: float = 0.05, penalty: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss by Adam steps over all rows."""
    model = QualityModel(cuts, np.zeros(cuts.shape[0] * (cuts.shape[1] + 1)), 0.0)
    good, mixed = model.bands(trusted), model.bands(unlabelled)
    size = len(model.weights)
    first, second = np.zeros(size + 1), np.zeros(size + 1)

    def gradient(own: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(own.ravel(), np.repeat(slope, own.shape[1]), size), slope.sum()) / len(own)

    for step in range(1, steps + 1):
        g, u = (model.weights[x].sum(axis=1) + model.bias for x in (good, mixed))
        chance_g, chance_u = 1 / (1 + np.exp(-g)), 1 / (1 + np.exp(-u))
        negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
        away = gradient(mixed, chance_u) - prior * gradient(good, chance_g)
        slope = prior * gradient(good, chance_g - 1) + away if negative >= 0 else -away
        slope[:-1] += penalty * model.weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        model.weights, model.bias = model.weights - move[:-1], model.bias - move[-1]
    return model


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ``measures``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z in slices(batch.column(1)):
                yield pa.record_batch([batch.column(0)[a:z], pa.array(list(measures(batch.column(1)[a:z])), pa.list_(pa.float64()))], ["doc_id", "measures"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id bigint, measures array<double>")


def learn_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> QualityModel:
    """Learn from the texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Trusted documents are those labelled 1, and the share of good ones is estimated by that among the labels;
    which documents are bad is not used. The weights are learned from at most ``max_documents`` each of the
    labelled and of all documents: the lowest by a hash of doc_id. The bands, and where bad documents begin, follow
    from all documents. Null labels are passed over. If no document is labelled 1, the model scores every text 0.5.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(*order).limit(max_documents)
    rows = stored(measured(docs.where("doc_id is not null")))
    others = rows.select("doc_id", F.lit(None).cast("int").alias("quality")).orderBy(*order).limit(max_documents)
    # A bounded number of keys and of rows.
    marks = known.union(others).groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max(F.col("quality").isNull()).alias("other"))
    found = rows.join(F.broadcast(marks), "doc_id").collect()
    trusted = np.array([r["measures"] for r in found if r["quality"] == 1])
    if not len(trusted):
        return QualityModel(np.zeros((len(MEASURES), 0)), np.zeros(len(MEASURES)), 0.0)
    labelled = sum(r["quality"] is not None for r in found)
    prior = min(len(trusted) / labelled, 0.99)
    cuts = rows.agg(*(F.percentile_approx(F.col("measures")[k], SHARES, ACCURACY).alias(m) for k, m in enumerate(MEASURES))).first()
    model = fit(trusted, np.array([r["measures"] for r in found if r["other"]]), prior, np.array(cuts))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.record_batch([pa.array(model.ranks(values))], ["rank"])

    # The risk ranks documents well but leans towards good ones, so the prior sets where bad ones begin.
    ranks = rows.select("measures").mapInArrow(rank, "rank double")
    model.bias = -ranks.agg(F.percentile_approx("rank", (1 - prior) * CERTAIN, ACCURACY)).first()[0]
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score``, the chance that it is good, of each row of ``docs`` (doc_id, text).

    Null and empty texts are scored as texts without words. Other columns are not used.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z in slices(batch.column(1)):
                yield pa.record_batch([batch.column(0)[a:z], pa.array(sent.value.scores(measures(batch.column(1)[a:z])))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")

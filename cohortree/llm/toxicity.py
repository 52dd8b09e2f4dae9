"""Toxicity scores from two class-conditional language models.

Toxic and ordinary training texts each give a word model with Kneser-Ney
smoothing: counts are discounted, and the mass set free goes to a distribution
that both models share.  That distribution counts in how many different texts
a word occurs, not how often, so one text cannot make a word look common.

A text's score compares its log-likelihoods under both models, per word.  Every word
counts, for either side; rare and unseen ones are scored through the shared distribution.
Since most words only reflect language and topic, the sum over well-attested words that
clearly mark toxic texts is a second measure.  A logistic curve turns both into a
probability.  The training texts themselves decide where "clearly" begins and what the
curve is: each of them is scored by models that have not seen it, and the cut-off with
the best predictions wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.llm.batches import by_size
from cohortree.llm.calibration import fit_curve, probabilities
from cohortree.llm.storage import stored
from cohortree.llm.words import word_hashes

DISCOUNT = 0.75
#: Texts that make a word well attested.
MIN_TEXTS = 4
#: Cut-offs to choose from: natural log of the likelihood ratio above which a word clearly marks toxic texts.
CUTOFFS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0)
#: Parts of the training texts; each is scored by models of the others.
FOLDS = 10
#: Labelled texts that the models learn from, and their bytes in total, about; a larger set is thinned by a hash of the id.
#: Their words, some 60 bytes each, are held by the driver and every worker.
MAX_TRAINING_TEXTS, MAX_TRAINING_BYTES = 200_000, 500_000_000
#: Digits, letters and non-ASCII bytes make words; A-Z count as a-z.
WORD_BYTES = np.array([b + 33 if 65 <= b <= 90 else b + 1 if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint64)


def _word_counts(parts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(parts).group_by(["word", "cell"]).aggregate([("n", "sum"), ("texts", "sum")]).rename_columns(["word", "cell", "n", "texts"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, by hash, and texts that have it, in each cell of fold and class."""
    parts: list[pa.Table] = []
    for batch in by_size(batches, 0):
        hashes, text = _hashed_words(batch.column(0).cast(pa.binary()).to_pylist())
        own = pa.table({"word": hashes.view(np.int64), "text": text}).group_by(["word", "text"]).aggregate([([], "count_all")])
        cells = 2 * batch.column(2).to_numpy() + batch.column(1).to_numpy()
        parts.append(_word_counts([pa.table({
            "word": own["word"], "cell": pa.array(cells[own["text"].to_numpy()], pa.int32()), "n": own["count_all"], "texts": pa.array(np.ones(own.num_rows, np.int64))})]))
        if sum(p.num_rows for p in parts) > 1_000_000:
            parts = [_word_counts(parts)]
            if parts[0].num_rows > 500_000:
                yield from parts[0].to_batches()
                parts = []
    if parts:
        yield from _word_counts(parts).to_batches()


def _hashed_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the text that it stands in."""
    data = b" ".join(x or b"" for x in texts) + b" "
    starts, _, hashes = word_hashes(data, WORD_BYTES)
    counts = np.diff(np.searchsorted(starts, np.cumsum([0, *[len(x or b"") + 1 for x in texts]])))
    return hashes, np.repeat(np.arange(len(texts)), counts)


def _places(known: np.ndarray, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text of each word, and its place in ``known`` (sorted hashes); unseen words come after the last."""
    hashes, text = _hashed_words(texts)
    at = np.searchsorted(known, hashes)
    seen = known[np.minimum(at, len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), bool)
    return text, np.where(seen, at, len(known))


def _per_word(text: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text, values, n) / np.maximum(np.bincount(text, minlength=n), 1)


def _measures(all_words: np.ndarray, clear_words: np.ndarray) -> np.ndarray:
    """Both measures of each text on the scale of the curve."""
    return np.column_stack([10 * all_words, scaled(clear_words)])


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence of each word (by sorted hash, unseen ones last), that of clear words only, and the curve to probability."""

    known: np.ndarray
    evidence: np.ndarray
    clear: np.ndarray
    curve: np.ndarray

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        text, at = _places(self.known, texts)
        x = _measures(*(_per_word(text, values[at], len(texts)) for values in (self.evidence, self.clear)))
        return probabilities(x, self.curve)

    def score(self, docs: DataFrame) -> DataFrame:
        """``id, score`` (0 to 1) for each row of ``docs`` (``id``, ``text``); null and empty texts have no evidence."""
        model = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, 1):
                scores = model.value.probabilities(batch.column(1).cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

        return docs.select("id", "text").mapInArrow(run, f"id {dict(docs.dtypes)['id']}, score double")


def scaled(ratio: float | np.ndarray) -> float | np.ndarray:
    """Evidence per word on a log scale, 0 for none."""
    return np.log1p(np.asarray(ratio) * 1000)


def _evidence(words: DataFrame) -> tuple[DataFrame, list[float]]:
    """``word, texts, evidence_0...``: log of the toxic to the ordinary likelihood, without each fold in turn and, last, from all texts.

    The list holds the same for words that no training text has.
    """
    names = [(f"ordinary_{i}", f"toxic_{i}") for i in range(FOLDS + 1)]
    total = words.agg(F.sum("texts").alias("texts"), *[x for pair in names for c in pair for x in (
        F.sum(c).alias(c), F.count_if(F.col(c) > 0).alias(f"kinds_{c}"))]).first()

    def smoothed(c: str) -> Column:
        backoff = DISCOUNT * total[f"kinds_{c}"] * F.col("texts") / total["texts"]
        return (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + backoff) / total[c]

    both = [bool(total[ordinary] and total[toxic]) for ordinary, toxic in names]
    unseen = [math.log(total[f"kinds_{t}"] / total[t] * total[o] / total[f"kinds_{o}"]) if ok else 0.0 for ok, (o, t) in zip(both, names, strict=True)]
    return words.select("word", "texts", *[
        (F.log(smoothed(t) / smoothed(o)) if ok else F.lit(0.0)).cast("float").alias(f"evidence_{i}") for i, (ok, (o, t)) in enumerate(zip(both, names, strict=True))]), unseen


def _log_loss(x: np.ndarray, toxic: np.ndarray, curve: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(toxic == 1, -1, 1) * (x @ curve[:-1] + curve[-1])).mean())


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the rows of ``docs`` (``id``, ``text``) that ``labels`` (``id``, ``toxic`` 0 or 1) marks.

    Null labels are ignored and equal texts count once per label.  Without labels of
    both kinds no word has evidence and every score is the share of toxic texts.
    """
    labels = stored(labels.where("toxic IN (0, 1)").select("id", F.col("toxic").cast("int").alias("toxic")).distinct(), "labels")
    share = MAX_TRAINING_TEXTS / max(labels.count(), MAX_TRAINING_TEXTS)
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    marked = docs.select("id", "text").join(F.broadcast(chosen), "id")
    once = marked.groupBy(F.xxhash64("text").alias("text"), "toxic").agg(F.min("id").alias("id"), F.max(F.octet_length("text")).alias("bytes")).select(
        "id", "toxic", F.pmod("text", F.lit(FOLDS)).cast("int").alias("fold"), "bytes")
    once = stored(once, "training_ids")
    share = MAX_TRAINING_BYTES / max(once.agg(F.sum("bytes")).first()[0] or 0, MAX_TRAINING_BYTES)
    once = once.where(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1_000_000)) < round(share * 1_000_000)).drop("bytes")
    marked = docs.select("id", "text").join(F.broadcast(once), "id").select("text", "toxic", "fold")

    counts = marked.mapInArrow(_count_words, "word long, cell int, n long, texts long")
    inside = lambda i, toxic: (F.col("cell") % 2 == toxic) & (F.floor(F.col("cell") / 2) != i)
    without = [F.sum(F.when(inside(i, toxic), F.col("n")).otherwise(0)).alias(f"{c}_{i}") for i in range(FOLDS + 1) for toxic, c in enumerate(("ordinary", "toxic"))]
    words = stored(counts.groupBy("word").agg(F.sum("texts").alias("texts"), *without), "word_counts")
    evidence, unseen = _evidence(words)
    table = evidence.toArrow()
    hashes = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, attested = hashes[order], np.append(table["texts"].to_numpy()[order] >= MIN_TEXTS, False)
    values = np.empty((len(order) + 1, FOLDS + 1), np.float32)
    for i in range(FOLDS + 1):
        values[:-1, i] = table[f"evidence_{i}"].to_numpy()[order]
    values[-1] = unseen
    del table
    known = docs.sparkSession.sparkContext.broadcast((hashes, values, attested))

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Evidence per word, of all words and of the clear ones under each cut-off, from models that have not seen the text."""
        hashes, values, attested = known.value
        for batch in by_size(batches, 0):
            text, at = _places(hashes, batch.column(0).cast(pa.binary()).to_pylist())
            own = values[at, batch.column(2).to_numpy()[text]]
            sums = [_per_word(text, x, batch.num_rows) for x in (own, *(np.where(attested[at] & (own > c), own, 0) for c in CUTOFFS))]
            yield pa.RecordBatch.from_arrays([pa.array(np.column_stack(sums).tolist(), pa.list_(pa.float64())), batch.column(1)], names=["sums", "toxic"])

    sample = marked.mapInArrow(measures, "sums array<double>, toxic int").toArrow()  # a few numbers per training text
    known.destroy()
    own = values[:, FOLDS].copy()
    del values
    toxic, sums = sample["toxic"].to_numpy(), sample["sums"].combine_chunks().flatten().to_numpy().reshape(-1, len(CUTOFFS) + 1)
    x = [_measures(sums[:, 0], column) for column in sums.T[1:]]
    curves = [fit_curve(one, toxic) for one in x]
    best = min(range(len(CUTOFFS)), key=lambda i: _log_loss(x[i], toxic, curves[i])) if len(toxic) else 0
    return ToxicityModel(hashes, own, np.where(attested & (own > CUTOFFS[best]), own, 0), curves[best])

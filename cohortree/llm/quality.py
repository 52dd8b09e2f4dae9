"""Quality scores from compression with two dictionaries.

Good and bad labelled texts each give a zstandard dictionary of what is typical for them.  A text is
compressed with both, and the difference of the two sizes, as a share of the larger one, says which kind it
resembles.  Texts of few, endlessly repeated words compress well with any dictionary, so the share of the
text that is left after compression counts too.  A logistic curve, fitted on labelled texts that gave no
dictionary, turns both into a probability.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.batches import by_size
from cohortree.llm.calibration import fit_curve, probabilities
from cohortree.llm.storage import stored

LEVEL = 3
DICTIONARY_BYTES = 262_144
#: Labelled texts to learn from, about; a larger set is thinned by a hash of the id.
MAX_TRAINING_TEXTS = 200_000
#: Pieces of labelled text of one kind that a dictionary is built from: their length, and their bytes in total, about.
PIECE_CHARS, MAX_SAMPLE_BYTES = 2_000, 12_000_000
#: One in so many labelled texts serves the curve instead of the dictionaries.
CURVE_PART = 4


def _dictionary(pieces: list[bytes]) -> bytes:
    """What is typical for ``pieces``; with too few of them to tell, the pieces themselves."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(256, sum(map(len, pieces)) // 8)), pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:DICTIONARY_BYTES]


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = dict(level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(**options)
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=content, **options)


def measures(dictionaries: tuple[bytes, bytes], texts: list[bytes | None]) -> np.ndarray:
    """Per text: how much smaller the good dictionary makes it than the bad one, and the log of the share that is left."""
    bad, good = map(_compressor, dictionaries)
    rows = np.array([(len(bad.compress(x or b"")), len(good.compress(x or b"")), max(len(x or b""), 1)) for x in texts], float).reshape(-1, 3)
    smaller, larger = rows[:, :2].min(axis=1), rows[:, :2].max(axis=1)
    return np.column_stack([10 * (rows[:, 0] - rows[:, 1]) / larger, np.log(np.minimum(smaller / rows[:, 2], 1) + 0.01)])


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and of good texts, and the curve to probability."""

    dictionaries: tuple[bytes, bytes]
    curve: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """``id, score`` (0 to 1, higher for good texts) for each row of ``docs`` (``id``, ``text``); null texts count as empty."""
        model = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, 1):
                scores = probabilities(measures(model.value.dictionaries, batch.column(1).cast(pa.binary()).to_pylist()), model.value.curve)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

        return docs.select("id", "text").mapInArrow(run, f"id {dict(docs.dtypes)['id']}, score double")


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the rows of ``docs`` (``id``, ``text``) that ``labels`` (``id``, ``quality`` 0 or 1) marks.

    Null labels and empty texts are ignored, and equal texts count once per label.  A kind without texts has an
    empty dictionary.  Without any label every score is 0.5.
    """
    labels = stored(labels.where("quality IN (0, 1)").select("id", F.col("quality").cast("int").alias("quality")).distinct(), "labels")
    share = MAX_TRAINING_TEXTS / max(labels.count(), MAX_TRAINING_TEXTS)
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    marked = docs.select("id", "text").where("text <> ''").join(F.broadcast(chosen), "id").select("text", "quality", F.xxhash64("text").alias("hash"))
    marked = stored(marked.dropDuplicates(["hash", "quality"]).withColumn("curve", F.pmod("hash", F.lit(CURVE_PART)) == 0), "marked_texts")

    sizes = {r[0]: r[1] for r in marked.where("NOT curve").groupBy("quality").agg(F.sum(F.octet_length("text"))).collect()}
    kept = F.when(F.col("quality") == 1, MAX_SAMPLE_BYTES / max(sizes.get(1, 0), 1)).otherwise(MAX_SAMPLE_BYTES / max(sizes.get(0, 0), 1))
    pieces = marked.where("NOT curve").select("quality", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))).alias("piece"))
    pieces = pieces.where(F.pmod(F.xxhash64("piece"), F.lit(1_000_000)) < kept * 1_000_000)

    def build(table: pa.Table) -> pa.Table:
        texts = sorted(table["piece"].cast(pa.binary()).to_pylist())
        return pa.table({"quality": table["quality"][:1], "dictionary": pa.array([_dictionary(texts)], pa.binary())})

    found = dict(pieces.groupBy("quality").applyInArrow(build, "quality int, dictionary binary").collect())
    dictionaries = (bytes(found.get(0, b"")), bytes(found.get(1, b"")))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            x = measures(dictionaries, batch.column(0).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column(1)], names=["difference", "left", "quality"])

    sample = marked.where("curve").select("text", "quality").mapInArrow(measured, "difference double, left double, quality int").toPandas()
    return QualityModel(dictionaries, fit_curve(sample[["difference", "left"]].to_numpy(float), sample["quality"].to_numpy(float)))

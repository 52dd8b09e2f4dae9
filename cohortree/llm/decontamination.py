"""Benchmark decontamination by winnowing.

A text's words are hashed, and so is every run of ``k`` consecutive words.  Of
each ``w`` neighbouring runs only the smallest hash is kept as a fingerprint.
Two texts that share a window of ``k + w - 1`` words then share a
fingerprint inside it, whatever surrounds the window.  Fingerprints of documents
and benchmark items are joined, and every hit is extended word by word, so only
real shared windows count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortree.llm.batches import by_size
from cohortree.llm.storage import stored
from cohortree.llm.words import BASE, mixed, word_hashes

RUN_WORDS = 5
FILTER_SLOTS = 1 << 22
SCAN_SCHEMA = "id long, n_words long, prints array<struct<length: int, position: long, print: long, words: array<string>>>"

#: For each byte 0 if it separates words, else the lower-case byte plus one.
WORD_BYTES = np.zeros(256, np.uint64)
for _byte in [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]:
    WORD_BYTES[_byte] = _byte + 1
for _byte in range(ord("A"), ord("Z") + 1):
    WORD_BYTES[_byte] = _byte + 33


def fingerprints(hashes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the kept run hashes; ``text`` numbers the text of each word."""
    run = min(length, RUN_WORDS)
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    values = np.zeros(len(hashes) - run + 1, np.uint64)
    for j in range(run):
        values = values * np.uint64(BASE) + hashes[j:j + len(values)]
    values = mixed(values)
    least, where = values[:n].copy(), np.zeros(n, np.int64)
    for j in range(1, length - run + 1):
        later = values[j:j + n]
        take = later <= least
        least[take], where[take] = later[take], j
    kept = np.unique((np.arange(n) + where)[text[:n] == text[length - 1:]])
    return kept, values[kept]


def _scan(lengths: list[int] | None, wanted: np.ndarray | None, whole: int):
    """Fingerprints per text; ``lengths`` None takes each text's own window length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("prints", pa.list_(pa.struct([
            ("length", pa.int32()), ("position", pa.int64()), ("print", pa.int64()), ("words", pa.list_(pa.string()))])))])
        for batch in by_size(batches, 1):
            texts = [x or b"" for x in batch.column(1).cast(pa.binary()).to_pylist()]
            data = b" ".join(texts) + b" "
            begins = np.cumsum([0, *[len(x) + 1 for x in texts]])
            starts, ends, hashes = word_hashes(data, WORD_BYTES)
            first = np.searchsorted(starts, begins)  # of each text, the number of its first word
            counts = np.diff(first)
            text = np.repeat(np.arange(len(texts)), counts)
            found: list[list[dict]] = [[] for _ in texts]
            for length in sorted({*np.minimum(counts, whole).tolist()} - {0} if lengths is None else lengths):
                kept, values = fingerprints(hashes, text, length)
                if lengths is None:
                    own = np.minimum(counts, whole)[text[kept]] == length
                    kept, values = kept[own], values[own]
                if wanted is not None:
                    hit = wanted[(values & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)]
                    kept, values = kept[hit], values[hit]
                around = length - min(length, RUN_WORDS)
                for at, value in zip(kept.tolist(), values.view(np.int64).tolist(), strict=True):
                    of = int(text[at])
                    words = [data[starts[i]:ends[i]].decode("utf-8", "replace") if first[of] <= i < first[of + 1] else None
                             for i in range(at - around, at + length)]
                    found[of].append({"length": length, "position": at - int(first[of]), "print": value,
                                      "words": [w and "".join(c.lower() if c < "\x80" else c for c in w) for w in words]})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, schema.field(2).type)], schema=schema)
    return run


def shared_windows(docs: DataFrame, items: DataFrame, window_words: int = 10) -> tuple[DataFrame, DataFrame]:
    """Find every window of ``window_words`` words that documents share with benchmark items.

    ``docs`` and ``items`` have the columns ``id`` (long) and ``text``.  Words are
    runs of digits, letters and non-ASCII characters; A-Z count as a-z.  An item
    shorter than a window counts as one window; null and empty texts have no words.
    Returns ``(counts, windows)``: ``id, n_words`` of each document row, and one row
    ``id, start, length, item_id`` per document window and item in which it occurs.
    Rows that repeat an id are taken as copies of one document.
    """
    items = stored(items.select("id", "text").mapInArrow(_scan(None, None, window_words), SCAN_SCHEMA), "benchmark_prints")
    items = items.select(F.col("id").alias("item_id"), F.inline("prints"))
    lengths = [row[0] for row in items.select("length").distinct().collect()]  # window_words values at most
    # A bitmap of fixed size leaves out most document fingerprints that no item has;
    # whatever it lets through is decided by the join.
    slots = items.select((F.col("print").bitwiseAND(FILTER_SLOTS - 1)).alias("slot")).distinct().toPandas()["slot"]
    wanted = np.zeros(FILTER_SLOTS, bool)
    wanted[slots.to_numpy(np.int64)] = True
    scanned = stored(docs.select("id", "text").mapInArrow(_scan(lengths, wanted, window_words), SCAN_SCHEMA), "document_prints")
    hits = scanned.where(F.size("prints") > 0).select("id", F.inline("prints")).join(
        items.select("item_id", "length", "print", F.col("words").alias("item_words")), ["length", "print"])
    run = F.least("length", F.lit(RUN_WORDS))
    windows = (
        hits.withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("length") - run)))
        .withColumn("window", F.slice("words", F.col("shift") + 1, F.col("length")))
        .where(~F.exists("window", F.isnull) & (F.col("window") == F.slice("item_words", F.col("shift") + 1, F.col("length"))))
        .select("id", (F.col("position") - F.col("length") + run + F.col("shift")).alias("start"), "length", "item_id")
        .distinct()
    )
    return scanned.select("id", "n_words"), windows


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """Per document: ``id, n_words, n_hit`` (words inside shared windows) and ``item_ids`` (sorted as strings)."""
    counts, windows = shared_windows(docs, items, window_words)
    windows = stored(windows, "shared_windows")
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        windows.select("id", "start", end.alias("end")).distinct()
        .withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("id").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))).alias("n_hit"))
    )
    found = windows.select("id", F.col("item_id").cast("string").alias("item")).distinct().groupBy("id").agg(
        F.sort_array(F.collect_list("item")).alias("item_ids"))
    return counts.join(covered.join(found, "id"), "id", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))

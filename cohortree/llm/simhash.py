"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits.  It is mapped to the bit counts of its 32 two-bit
segments, a point in a grid.  Flipping one bit moves the point by one step, so
the Manhattan distance of two points never exceeds the number of differing
bits.  With at most three differing bits, one half of the segments is at most
one step apart: points meet in a range join on the cells of each half, and
every pair found is verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.batches import by_size
from cohortree.llm.components import connected_components
from cohortree.llm.storage import stored

SEED = 42
LOW_BITS = 0x55555555
SEGMENTS_PER_HALF = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's shingles: a bit is set if it is set in over half of their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    ends = list(accumulate(len(w) + 1 for w in words))
    joined = b" ".join(words)
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e - 1], SEED) for s, e in zip(starts, ends[min(shingle_words, len(words)) - 1:])], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` (a long) for each row of ``docs`` (``id``, ``text``).

    A-Z count as a-z; words end at blanks, tabs and line ends.  A text with
    fewer words than a shingle is one shingle; one without words, or null, has
    fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            prints = [fingerprint(x or b"", shingle_words) for x in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "fingerprint"])

    return docs.select("id", "text").mapInArrow(run, "id long, fingerprint long")


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints that differ in at most ``max_bits`` (0 to 3) bits.

    ``prints`` has one row per fingerprint.  A pair can appear twice.  A
    fingerprint has at most 43,744 partners, however many texts there are.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    value = F.col("fingerprint")
    halves = F.array(F.shiftrightunsigned(value, 32), value.bitwiseAND(0xFFFFFFFF))
    # A cell holds the bit counts of a half's 16 segments, side by side.
    cells = prints.select("fingerprint", F.posexplode(halves).alias("half", "bits")).select(
        "fingerprint", "half", (F.col("bits") - F.shiftrightunsigned("bits", 1).bitwiseAND(LOW_BITS)).alias("cell"))
    one_up = F.concat(*[
        F.when(F.expr(f"(shiftright(cell, {2 * i}) & 3) < 2"), F.array(F.col("cell") + (1 << 2 * i))).otherwise(F.array().cast("array<long>"))
        for i in range(SEGMENTS_PER_HALF)])
    probes = cells.select(F.col("fingerprint").alias("a"), "half", F.col("cell").alias("own"),
                          F.explode(F.concat(F.array("cell"), one_up) if max_bits > 1 else F.array("cell")).alias("cell"))
    same_cell_once = (F.col("own") != F.col("cell")) | (F.col("a") < F.col("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(cells.withColumnRenamed("fingerprint", "b"), ["half", "cell"]).where(close & same_cell_once).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``id, fingerprint, component`` for each row of ``docs`` (``id`` long, ``text``).

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits;
    the component is the smallest id reachable by links.  Equal fingerprints are
    compared once, so large groups of copies cost no more than one text.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "classes")
    pairs = linked_fingerprints(classes.select("fingerprint"), max_bits)
    # Components are found on fingerprints; each then takes the smallest id of all its rows.
    parts = stored(connected_components(pairs), "components")
    smallest = parts.join(classes, F.col("node") == F.col("fingerprint")).groupBy("component").agg(F.min("first_id").alias("smallest"))
    known = classes.join(parts.join(smallest, "component").select(F.col("node").alias("fingerprint"), "smallest"), "fingerprint", "left")
    known = stored(known.select("fingerprint", F.coalesce("smallest", "first_id").alias("component")), "class_components")
    return rows.join(known, "fingerprint").select("id", "fingerprint", "component")

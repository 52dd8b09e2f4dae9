"""Scores of texts under a hashed maximum-entropy language model.

Words are sorted by frequency into classes of up to 16 classes, down to single words.  The
model predicts a word by the choices on the way to it.  Each choice is a softmax over the
branches, which starts from their shares of the training text and adds weights for the
previous word, the previous two words and two words further back.  So the words before it
decide about each single word, at a cost that grows with the logarithm of the vocabulary.
The weights for a context and a choice are one row of a table, found by hash.  Each class has
rows in proportion to its share of the text.

Weights are trained in rounds, in which tasks add up what they see in their own texts.  A
context's weights are those that alone would give its observed counts.  As contexts overlap,
the weights are scaled down, by factors for each kind of context and its frequency.  Newton
steps on the likelihood of texts not counted so far find these factors.  All of this is sums
over texts, so it does not matter how they are dealt to tasks.  Words are known by 64-bit
hashes, so all work on tokens is done on numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.batches import by_size
from cohortree.llm.storage import stored
from cohortree.llm.words import word_hashes

#: Branches of a class, kinds of contexts, and frequencies of contexts (powers of two) that are told apart.
WIDTH, CONTEXTS, POWERS = 16, 4, 16
#: Beside one row for each class, the weight table has at least four weights for a training token; the bounds are powers of two.
LEAST_WEIGHTS, MOST_WEIGHTS = 12, 24
#: Tokens taken at a time, and how many tokens' worth of plain shares each context's counts are smoothed with.
STEP_TOKENS, SMOOTHING = 4096, 32
#: Tokens that a task gathers before it adds them to its word counts (8 bytes each).
COUNTED_TOKENS = 1 << 21
#: The last texts of these 32 parts fit the factors before they are counted: one part for each Newton step.
PARTS, FITTED = 32, 2
#: Word counts that every task gets at most (16 bytes each); the others are joined by shuffle.
MAX_COMMON_WORDS = 1_000_000
#: Hash buckets for the words beyond those at most.  Words in one bucket share a leaf by their counts.
MAX_BUCKETS = 1 << 21
END = np.uint64(1)
#: Bytes that belong to words (1) and those that separate them (0), with A-Z as a-z.
WORD_BYTES = np.array([0 if b == 32 or 9 <= b <= 13 else (b + 32 if 65 <= b <= 90 else b) + 1 for b in range(256)], np.uint64)


class Tokens(NamedTuple):
    """Words and ends of several texts in one sequence."""

    hashes: np.ndarray
    text: np.ndarray


class Words(NamedTuple):
    """Sorted hashes of common words, where each value of their leading bits starts, and the buckets (of so many) that hold rare words."""

    common: np.ndarray
    starts: np.ndarray
    rare: np.ndarray
    buckets: int


class Tree(NamedTuple):
    """Classes of words; the first is the root.  ``parent`` and ``branch`` are given for all leaves and then all classes, the rest for classes."""

    parent: np.ndarray
    branch: np.ndarray
    shares: np.ndarray
    first_row: np.ndarray
    rows: np.ndarray


def tokens_of(texts: list[bytes]) -> Tokens:
    """The words of each text, and one end after them."""
    data = b" ".join(texts) + b" "
    starts, _, hashes = word_hashes(data, WORD_BYTES)
    begins = np.cumsum([0, *[len(x) + 1 for x in texts]])
    counts = np.diff(np.searchsorted(starts, begins))
    return Tokens(np.insert(hashes, np.cumsum(counts), END), np.repeat(np.arange(len(texts)), counts + 1))


def word_tree(mass: np.ndarray, rows: int = 16) -> Tree:
    """Tree over leaves of the given masses.  Classes get a row of weights each and their shares of ``rows`` more."""
    order, n, step = np.argsort(-mass, kind="stable"), len(mass), np.arange(1, WIDTH)
    below = np.concatenate([[0.0], np.cumsum(mass[order])])
    parent, branch = [np.zeros(n, np.int32), np.zeros(1, np.int32)], [np.zeros(n, np.int8), np.zeros(1, np.int8)]
    shares, totals, classes, start, end = [], [], 0, np.array([0]), np.array([n])
    while len(start):  # all classes of one level, as ranges of the sorted leaves
        total, s, e = below[end] - below[start], start[:, None], end[:, None]
        cut = np.searchsorted(below, below[s] + total[:, None] * step / WIDTH)  # equal masses, but no empty branch
        cut = np.maximum(np.minimum(np.maximum.accumulate(cut - step, axis=1) + step, e - WIDTH + step), s + step)
        cut = np.where(e - s > WIDTH ** 2, cut, np.minimum(s + step * np.where(e - s > WIDTH, WIDTH, 1), e))
        low, high = np.hstack([s, cut]), np.hstack([cut, e])
        shares.append(np.log(np.maximum((below[high] - below[low]) / total[:, None], 1e-30)).astype(np.float32))
        totals.append(total)
        of, at = np.nonzero(high - low == 1)
        parent[0][order[low[of, at]]], branch[0][order[low[of, at]]] = classes + of, at
        of, at = np.nonzero(high - low > 1)
        parent.append((classes + of).astype(np.int32))
        branch.append(at.astype(np.int8))
        classes, start, end = classes + len(start), low[of, at], high[of, at]
    total = np.concatenate(totals)
    size = 1 + (total / total.sum() * rows).astype(np.int64)
    return Tree(np.concatenate(parent), np.concatenate(branch), np.concatenate(shares), np.cumsum(size) - size, size)


def _place(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in a sorted table, or the table's length."""
    at = np.searchsorted(table, values)
    return np.where(table[np.minimum(at, len(table) - 1)] == values, at, len(table)) if len(table) else at


def _starts(common: np.ndarray) -> np.ndarray:
    """First place in the sorted hashes for each value of their leading bits, about one for each hash."""
    bits = max(len(common).bit_length(), 1)
    return np.searchsorted(common >> np.uint64(64 - bits), np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)


def _common_place(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash among the common words, or their number.

    Hashes are spread evenly, so the place is a few steps from where their leading bits start.
    """
    n = len(words.common)
    if not n:
        return np.zeros(len(hashes), np.int64)
    at = words.starts.take(hashes >> np.uint64(65 - len(words.starts).bit_length())).astype(np.int64)
    later = np.flatnonzero(words.common.take(at, mode="clip") < hashes)
    while len(later):
        at[later] += 1
        places = at.take(later)
        later = later[(places < n) & (words.common.take(places, mode="clip") < hashes.take(later))]
    return np.where(words.common.take(at, mode="clip") == hashes, at, n)


def _leaves(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Leaf of each token: first those of common words, then those of rare ones and last that of words never seen."""
    at = _common_place(words, hashes)
    other = np.flatnonzero(at == len(words.common))
    at[other] += _place(words.rare, (hashes[other] >> np.uint64(20) & np.uint64(words.buckets - 1)).astype(np.int32))
    return at


def _contexts(tokens: Tokens) -> np.ndarray:
    """32-bit hashes of what stands before each token, one row per feature."""
    back = []
    for k in (1, 2, 3):
        earlier = np.concatenate([np.zeros(min(k, len(tokens.hashes)), np.uint64), tokens.hashes[:-k]])
        same = np.concatenate([np.full(min(k, len(tokens.text)), -1), tokens.text[:-k]]) == tokens.text
        back.append(np.where(same, earlier, np.uint64(0)))
    both = (back[0] * np.uint64(0x9E3779B97F4A7C15) ^ back[1]) * np.uint64(0xBF58476D1CE4E5B9)
    return np.stack([((x + np.uint64(i)) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)) for i, x in enumerate((back[0], both, back[1], back[2]))])


def _steps(tree: Tree, contexts: np.ndarray, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, contexts and leaves of some tokens at a time, by class, as the weights of a class lie close together in memory."""
    order = np.argsort(tree.parent.take(leaves))
    for i in range(0, len(order), STEP_TOKENS):
        at = order[i:i + STEP_TOKENS]
        yield at, contexts.take(at, axis=1), leaves.take(at)


def _choices(tree: Tree, table_rows: int, contexts: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All choices on the way to each leaf: the token, the class, the branch taken, and the row of weights for each context."""
    token, at, found = np.arange(len(leaves)), leaves, []
    while len(at) or not found:
        of = tree.parent.take(at)
        found.append((token, of, tree.branch.take(at)))
        on = np.flatnonzero(of)
        token, at = token.take(on), of.take(on) + (len(tree.parent) - len(tree.shares))
    token, of, branch = (np.concatenate(x) for x in zip(*found, strict=True))
    row = contexts.take(token, axis=1)
    row *= tree.rows.view(np.uint64).take(of)
    row >>= np.uint64(32)
    row = row.view(np.int64)
    row += tree.first_row.take(of)
    row += np.arange(CONTEXTS)[:, None] * (table_rows // CONTEXTS)
    return token, of, branch, row


def log_probabilities(tree: Tree, weights: np.ndarray, contexts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Natural log of each leaf's probability after its context."""
    table = weights.reshape(-1, WIDTH)
    token, of, branch, rows = _choices(tree, len(table), contexts, leaves)
    odds = tree.shares.take(of, axis=0)
    for row in rows:
        odds += table.take(row, axis=0)
    np.minimum(odds, np.float32(80), out=odds)
    logs = odds.ravel().take(np.arange(0, odds.size, WIDTH) + branch)
    logs -= np.log(np.exp(odds, out=odds) @ np.ones(WIDTH, np.float32))
    return np.bincount(token, logs, len(leaves))


def lone_weights(tree: Tree, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights that would give each context's counts if it were the only one, and the frequency of each row's context as a power of two."""
    table = counts.reshape(CONTEXTS, -1, WIDTH)
    shares, weights, powers = np.repeat(tree.shares, tree.rows, axis=0), np.empty(table.shape, np.float16), np.empty(table.shape[:2], np.uint8)
    prior = np.exp(shares) * np.float32(SMOOTHING)
    for own, out, power in zip(table, weights, powers, strict=True):
        n = own.sum(axis=1, keepdims=True)
        odds = own + prior
        odds /= n + np.float32(SMOOTHING)
        out[:] = np.subtract(np.log(odds, out=odds), shares, out=odds)
        power[:] = np.minimum(np.log2(n[:, 0] + 1), POWERS - 1)
    return weights.reshape(-1, WIDTH), powers.ravel()


def _slopes(tree: Tree, weights: np.ndarray, powers: np.ndarray, factors: np.ndarray, contexts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Gradient of the log likelihood by the factors, followed by its negative second derivatives."""
    _, of, branch, rows = _choices(tree, len(weights), contexts, leaves)
    kinds, own = powers.take(rows) + np.arange(CONTEXTS)[:, None] * POWERS, weights.take(rows, axis=0).astype(np.float32)
    odds, size, ones = tree.shares.take(of, axis=0), len(factors), np.ones(WIDTH, np.float32)
    for kind, values in zip(kinds, own, strict=True):
        odds += factors.astype(np.float32).take(kind)[:, None] * values
    shares = np.exp(np.minimum(odds, np.float32(80), out=odds), out=odds)
    shares /= (shares @ ones)[:, None]
    for values in own:
        values -= ((values * shares) @ ones)[:, None]
    first, second = np.bincount(kinds.ravel(), own[:, np.arange(len(of)), branch].ravel(), size), np.zeros((size, size))
    for i in range(CONTEXTS):
        weighted = own[i] * shares
        for j in range(i + 1):
            both = np.bincount(kinds[i] * size + kinds[j], (weighted * own[j]) @ ones, size * size).reshape(size, size)
            second += both if i == j else both + both.T
    return np.concatenate([first, second.ravel()])


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words in a task's texts."""
    keys, counts, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def added() -> tuple[np.ndarray, np.ndarray]:
        own, n = np.unique(np.concatenate([*waiting, keys[:0]]), return_counts=True)
        waiting.clear()
        both, back = np.unique(np.concatenate([keys, own]), return_inverse=True)
        return both, np.bincount(back, np.concatenate([counts, n]), len(both)).astype(np.int64)

    for batch in by_size(batches, 0):
        waiting.append(tokens_of(_texts(batch, 0)).hashes)
        if sum(map(len, waiting)) > COUNTED_TOKENS:
            keys, counts = added()
        if len(keys) > 3_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])
            keys, counts = keys[:0], counts[:0]
    keys, counts = added()
    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _observe(texts: DataFrame, words: Broadcast, totals: np.ndarray, model: Broadcast | None = None, factors: np.ndarray | None = None) -> np.ndarray:
    """Add to ``totals`` how often each branch was taken after each context; return the slopes of the factors under ``model``, if given.

    Sums are formed in slices, each by one task.
    """
    slices, size = 64, len(totals)

    def packed(part: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([len(values)], pa.int32()), pa.array(
            [pa.compress(values.astype(np.float32).tobytes(), "zstd", asbytes=True)], pa.binary())], names=["part", "n", "sums"])

    def unpacked(n: int, sums: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(sums, 4 * n, "zstd", asbytes=True), np.float32)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tree, known), counts, slopes, seen = words.value, np.zeros(size, np.int32), 0, 0
        for batch in by_size(batches, 0):
            tokens = tokens_of(_texts(batch, 0))
            contexts, leaves = _contexts(tokens), _leaves(known, tokens.hashes)
            for _, *step in _steps(tree, contexts, leaves):
                _, _, branch, rows = _choices(tree, size // WIDTH, *step)
                np.add.at(counts, (rows * WIDTH + branch).ravel(), np.int32(1))
                if model:
                    slopes = slopes + _slopes(tree, *model.value, factors, *step)
            seen += len(leaves)
            if seen > 1 << 30:  # before a count can overflow
                yield from map(packed, range(slices), np.split(counts, slices))
                counts[:], seen = 0, 0
        if seen:
            yield from map(packed, range(slices), np.split(counts, slices))
        if model and np.ndim(slopes):
            yield packed(slices, slopes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                added[part] = added.get(part, np.zeros(n)) + unpacked(n, sums)
        yield from (packed(part, total) for part, total in added.items())

    # One long task per core, as each returns a whole table.
    schema, tasks = "part int, n int, sums binary", texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    slopes = np.zeros(0)
    for row in tasks.mapInArrow(observe, schema).repartition("part").mapInArrow(add, schema).toArrow().to_pylist():
        if row["part"] == slices:
            slopes = unpacked(row["n"], row["sums"]).astype(np.float64)
        else:
            np.split(totals, slices)[row["part"]][:] += unpacked(row["n"], row["sums"])
    return slopes


def _trained(training: DataFrame, tree: Tree, words: Broadcast) -> np.ndarray:
    """The weight table after all texts of ``training`` (``id``, ``text``) were read once."""
    context, counts = training.sparkSession.sparkContext, np.zeros(int(tree.rows.sum()) * CONTEXTS * WIDTH, np.float32)
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    _observe(training.where(part >= FITTED).select("text"), words, counts)
    factors = np.full(CONTEXTS * POWERS, 0.5)
    for i in range(FITTED):
        model = context.broadcast(lone_weights(tree, counts))
        slopes = _observe(training.where(part == i).select("text"), words, counts, model, factors)
        model.destroy()
        del model
        if len(slopes):
            second = slopes[len(factors):].reshape(len(factors), -1)
            # Damped, as the likelihood is no parabola; a factor lies between ignoring a context and trusting it alone.
            factors = np.clip(factors + np.linalg.solve(second + np.diag(0.3 * np.diag(second) + 1), slopes[:len(factors)]), 0, 1)
    weights, powers = lone_weights(tree, counts)
    scale = factors.astype(np.float16)[powers.reshape(CONTEXTS, -1) + np.arange(CONTEXTS)[:, None] * POWERS]
    weights *= scale.reshape(-1, 1)
    return weights


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of each row of ``docs`` (``id`` long, ``text``) after learning from ``training`` (``id``, ``text``).

    Returns ``id, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are the
    words between blanks, tabs and line ends, with A-Z as a-z, and one end per text; null
    texts have only the end.  ``base_score`` takes each word's smoothed share of the
    training text, ``score`` the model's probability.  ``id`` must identify rows.
    """
    counts = stored(training.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    powers = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    tokens, words = sum(r["n"] for r in powers), sum(r["words"] for r in powers)
    common, least = 0, 62
    for power, count, _ in sorted(powers, reverse=True):
        if common + count > MAX_COMMON_WORDS:
            break
        common, least = common + count, power
    table = counts.where(F.col("n") >= 1 << least).select("word", "n").toArrow()
    known, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(known)
    known, n = known[order], n[order]
    buckets = min(16 << (words - common).bit_length(), MAX_BUCKETS)
    shared = counts.where(F.col("n") < 1 << least).groupBy(F.shiftrightunsigned("word", 20).bitwiseAND(buckets - 1).alias("bucket")).agg(
        (F.sum("n") + 0.5 * (F.count("*") + 1)).cast("double").alias("mass")).toArrow().sort_by("bucket")
    mass, rare = np.concatenate([n + 0.5, shared["mass"].to_numpy(), [0.5]]), shared["bucket"].to_numpy().astype(np.int32)
    del table, order, n, shared  # they can take much of the driver's memory

    context = docs.sparkSession.sparkContext
    tree = word_tree(mass, (1 << min(max(tokens.bit_length() + 2, LEAST_WEIGHTS), MOST_WEIGHTS)) // (CONTEXTS * WIDTH))
    leaves = context.broadcast((tree, Words(known, _starts(known), rare, buckets)))
    model = context.broadcast((_trained(training, tree, leaves), np.log10(mass)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tree, known), (weights, log_mass) = leaves.value, model.value
        weights = weights.astype(np.float32)  # half precision is for the way here; sums are faster without it
        for batch in by_size(batches, 1):
            own = tokens_of(_texts(batch, 1))
            contexts, at = _contexts(own), _leaves(known, own.hashes)
            context = -log_mass[at]
            for places, *step in _steps(tree, contexts, at):
                context[places] += log_probabilities(tree, weights, *step) / np.log(10)
            common = at < len(known.common)
            logs = np.where(common, log_mass[at], 0.0)
            rare, n = own.hashes[~common].view(np.int64), batch.num_rows
            ends = np.concatenate([[0], np.cumsum(np.bincount(own.text[~common], minlength=n))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.bincount(own.text, w, n)) .cast(t) for w, t in ((None, pa.int64()), (common, pa.int64()), (logs, pa.float64()), (context, pa.float64()))),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare))],
                names=["id", "n_tokens", "common", "logs", "context", "rare"])

    scored = stored(docs.select("id", "text").mapInArrow(score, "id long, n_tokens long, common long, logs double, context double, rare array<long>"), "scores")
    rare = (
        scored.select("id", F.explode("rare").alias("word")).groupBy("id", "word").agg(F.count("*").alias("times"))
        .join(counts.where(F.col("n") < 1 << least).select("word", "n"), "word", "left")
        .groupBy("id").agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "id", "left").select(
        "id", "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (words + 1)))).alias("base_score"), (logs + F.col("context")).alias("score"))

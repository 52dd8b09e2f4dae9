"""Byte-pair encoding and decoding of whole corpora through a table of distinct words.

Texts are split into words once and become blocks: about a megabyte of documents whose words are numbers.
Numbers below the size of the lookup table stand for the corpus's most frequent words, which every task
gets; the others stand for the block's own list of rare words.  Rare words are brought together by value,
each distinct one is encoded once, and the ids are joined back to the block by position.  A block names a
word at most once, so no word that is shuffled can be hot.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.llm.batches import by_size
from cohortree.llm.storage import removed_afterwards, stored
from cohortree.llm.vocabulary import byte_pieces, encoded, special_strings, tokenizer_text

#: Words in the lookup table at most, and the longest word it takes: about 60 MB in a worker.
MAX_COMMON_WORDS, MAX_COMMON_BYTES = 1_000_000, 64
#: Words of the corpus for each group of rare words that is encoded together.  Small groups would make short lists, which compress badly.
WORDS_PER_BUCKET = 8_000_000
COMPRESSION_LEVEL = 9
#: Blocks that a task puts together, about.  They reach it in one batch.
BLOCKS_PER_TASK = 24
#: White space besides single blanks and line feeds, and all of it.
OTHER_SPACE = "\t\x0b-\r\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = OTHER_SPACE + " \n"
#: A word takes the one blank before it; longer white space leaves its last character to the next match.
WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")


def split_words(text: str, specials: list[str]) -> list[str]:
    """Cut ``text`` into words whose encodings, put together, are the encoding of the text."""
    if not any(s in text for s in specials):
        return WORD.findall(text)
    parts = re.split("(" + "|".join(map(re.escape, specials)) + ")", text)
    return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORD.findall(part))]


def split_texts(texts: pa.StringArray, specials: list[str]) -> pa.ListArray:
    """``split_words`` of each text, with empty words in between at times; null texts count as empty.

    Where white space is only single blanks and line feeds, which is nearly everywhere, whole arrays are cut at once.
    """
    texts = texts.fill_null("")
    odd = pc.match_substring_regex(texts, "|".join([f"[{SPACE}][{SPACE}]|[{OTHER_SPACE}]|\\x00", *map(re.escape, specials)]))
    marked = pc.replace_substring(pc.replace_substring(texts.filter(pc.invert(odd)), " ", "\0 "), "\n", "\0\n\0")
    words = pc.split_pattern(marked, "\0")
    if not pc.any(odd).as_py():
        return words
    others = pa.array([split_words(t, specials) for t in texts.filter(odd).to_pylist()], words.type)
    order = np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([words, others]).take(pa.array(np.argsort(order)))


def _memory_returned(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, after which the worker gives unused memory back: its next task may load the lookup table."""
    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
    return tidy


def _repeated_words(specials: list[str]):
    """Count words in a task.  Those it meets only once are left out: no frequent word is alone everywhere."""
    def total(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    def kept(table: pa.Table) -> list[pa.RecordBatch]:
        frequent = table.filter(pc.and_(pc.greater(table["n"], 1), pc.less_equal(pc.binary_length(table["word"]), MAX_COMMON_BYTES)))
        return frequent.sort_by("word").to_batches()  # neighbours that begin alike make a smaller shuffle

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, merged = [pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})], 0
        for batch in by_size(batches, 0):
            words, n = pc.value_counts(split_texts(batch.column(0), specials).flatten()).flatten()
            parts.append(pa.table({"word": words, "n": n}))
            if sum(p.num_rows for p in parts) > merged + 400_000:
                parts = [total(parts)]
                merged = parts[0].num_rows
                if merged > 1_000_000:
                    yield from kept(parts[0])
                    parts, merged = [parts[0].schema.empty_table()], 0
        yield from kept(total(parts))
    return count


def _ids(text: str, words: list[str]) -> list[bytes]:
    """Ids of each word.  The tokenizer's own results are large, so they are taken a few thousand at a time."""
    return [np.array(x, "<u4").tobytes() for i in range(0, len(words), 4096) for x in encoded(text, words[i:i + 4096])]


def _hashes(words: pa.StringArray) -> np.ndarray:
    return np.fromiter(map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words))


class WordTable:
    """Frequent words and their ids.  Words are found by hash and then compared, so a find is exact."""

    def __init__(self, words: pa.StringArray, ids: pa.BinaryArray):
        self.words, self.ids = words, ids

    @functools.cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of the words and where each stands; made once in a worker."""
        hashes = np.concatenate([np.zeros(0, np.int64), *(_hashes(self.words.slice(i, 50_000)) for i in range(0, len(self.words), 50_000))])
        order = np.argsort(hashes)
        return hashes[order], order

    def find(self, words: pa.StringArray) -> np.ndarray:
        """Number of each word, or the table's length for words that it lacks."""
        hashes, order = self.places
        if not len(order):
            return np.zeros(len(words), np.int64)
        at = order[np.minimum(np.searchsorted(hashes, _hashes(words)), len(order) - 1)]
        same = pc.equal(self.words.take(pa.array(at)), words).to_numpy(zero_copy_only=False)
        return np.where(same, at, len(order))


def _frequency_step() -> Column:
    """Steps of the word count ``n``, eight for each doubling."""
    return F.floor(F.log2("n") * 8).cast("int")


def _common_words(docs: DataFrame, text: str, specials: list[str]) -> tuple[WordTable, int]:
    """The most frequent words, at most ``MAX_COMMON_WORDS``, and how many words the corpus has, repeats included."""
    words = docs.select("text").mapInArrow(_memory_returned(_repeated_words(specials)), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words, "frequent_words")
    steps = words.groupBy(_frequency_step().alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()  # 8 * 63 rows at most
    total, least = 0, 8 * 64
    for step, count, _ in sorted(steps, reverse=True):
        total += count
        if total > MAX_COMMON_WORDS:
            break
        least = step

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            yield batch.append_column("ids", pa.array(_ids(text, batch.column(0).to_pylist()), pa.binary()))

    chosen = words.where(_frequency_step() >= least).mapInArrow(_memory_returned(encode), "word string, n long, ids binary")
    chosen = chosen.toArrow().sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    column = lambda name, kind: pa.concat_arrays([pa.array([], kind), *chosen[name].chunks])
    return WordTable(column("word", pa.string()), column("ids", pa.binary())), sum(r["n"] for r in steps)


def _packed(numbers: np.ndarray) -> bytes:
    """Word numbers, compressed: first all lowest bytes, then all second bytes and so on."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), COMPRESSION_LEVEL)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _packed_list(items: list[bytes]) -> bytes:
    return zstandard.compress(np.array([len(items), *map(len, items)], "<u4").tobytes() + b"".join(items), COMPRESSION_LEVEL)


def _binary_array(ends: np.ndarray, data: pa.Buffer) -> pa.BinaryArray:
    """Consecutive parts of ``data`` that end at ``ends``."""
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), data])


def _unpacked_list(data: bytes) -> pa.BinaryArray:
    plain = zstandard.decompress(data)
    count = int(np.frombuffer(plain, "<u4", 1)[0])
    return _binary_array(np.cumsum(np.frombuffer(plain, "<u4", count, 4)), pa.py_buffer(plain[4 + 4 * count:]))


def _grouped(parts: pa.BinaryArray, counts: np.ndarray) -> pa.BinaryArray:
    """Join runs of ``counts`` items each into one item."""
    offsets = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset:parts.offset + len(parts) + 1] if len(parts) else np.zeros(1, np.int32)
    data = parts.buffers()[2] if len(parts) else None
    return _binary_array(offsets[np.cumsum(counts)] - offsets[0], data.slice(int(offsets[0])) if data else pa.py_buffer(b""))


def _blocks(table: Callable[[], WordTable], specials: list[str], buckets: int):
    """One row per block: its document ids, the words per document, the word numbers and the rare words by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, known = TaskContext.get().partitionId() << 33, table()
        for batch in by_size(batches, 1):
            lists = split_texts(batch.column(1), specials)
            words = lists.flatten().dictionary_encode()
            numbers = known.find(words.dictionary)
            rare = np.flatnonzero(numbers == len(known.words))
            rare = rare[pc.sort_indices(words.dictionary.take(pa.array(rare))).to_numpy()]
            spelled = words.dictionary.take(pa.array(rare)).cast(pa.binary()).to_numpy(zero_copy_only=False)
            own = np.array([zlib.crc32(w) % buckets for w in spelled], np.int64)
            order = np.argsort(own, kind="stable")
            numbers[rare[order]] = len(known.words) + np.arange(len(rare))
            used, starts = np.unique(own[order], return_index=True)
            lists_of_rare = [{"bucket": b, "words": _packed_list([spelled[i] for i in part])} for b, part in zip(used.tolist(), np.split(order, starts[1:]), strict=False)]
            yield pa.RecordBatch.from_arrays([
                pa.array([block], pa.int64()), pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0)),
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), lists.value_lengths().cast(pa.int64())),
                pa.array([_packed(numbers[words.indices.to_numpy()])], pa.binary()),
                pa.array([lists_of_rare], pa.list_(pa.struct([("bucket", pa.int64()), ("words", pa.binary())]))),
            ], names=["block", "ids", "counts", "numbers", "rare"])
            block += 1
    return run


def _encode_rare(text: str):
    """Replace lists of words by lists of ids.  Each distinct word is encoded once, unless a task has over 250,000."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of: dict[bytes, bytes] = {}
        for batch in by_size(batches, 2, 50_000):
            lists = [_unpacked_list(x).to_numpy(zero_copy_only=False) for x in batch.column(2).to_pylist()]
            if len(ids_of) > 250_000:
                ids_of.clear()
            new = list({w for words in lists for w in words} - ids_of.keys())
            ids_of.update(zip(new, _ids(text, [w.decode() for w in new]), strict=True))
            found = pa.array([_packed_list([ids_of[w] for w in words]) for words in lists], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names=["block", "bucket", "found"])
    return run


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``id, n_tokens, ids`` for each row of ``docs`` (``id``, ``text``).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, without
    begin or end tokens.  A null text counts as empty and has no ids.  The
    tokenizer must be a byte-level one.  ``id`` is only handed on: it can be null or repeated.
    """
    text = tokenizer_text(tokenizer_path)
    specials, id_type = special_strings(text), dict(docs.dtypes)["id"]
    with removed_afterwards(docs.sparkSession):  # the word counts are not read again
        table, words = _common_words(docs, text, specials)
    known = docs.sparkSession.sparkContext.broadcast(table)
    blocks = stored(docs.select("id", "text").mapInArrow(
        _memory_returned(_blocks(lambda: known.value, specials, max(8, words // WORDS_PER_BUCKET))),
        f"block long, ids array<{id_type}>, counts array<long>, numbers binary, rare array<struct<bucket:long,words:binary>>"), "blocks")
    rare = blocks.select("block", F.inline("rare")).repartition("bucket").mapInArrow(_memory_returned(_encode_rare(text)), "block long, bucket long, found binary")
    tasks = blocks.count() // BLOCKS_PER_TASK + 1
    rare = rare.repartition(tasks, "block").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "found"))).alias("rare"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, counts, numbers, found = (batch.column(i)[row] for i in range(4))
                table = pa.concat_arrays([known.value.ids, *(_unpacked_list(x["found"]) for x in found.as_py() or ())])
                out = _grouped(table.take(pa.array(_unpacked(numbers.as_py()))), counts.values.to_numpy())
                lengths = pc.divide(pc.binary_length(out), 4).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids.values, lengths, out], names=["id", "n_tokens", "ids"])

    joined = blocks.select("block", "ids", "counts", "numbers").repartition(tasks, "block").join(rare, "block", "left")
    return joined.select("ids", "counts", "numbers", "rare").mapInArrow(assemble, f"id {id_type}, n_tokens long, ids binary")


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Put the text back together: ``id, n_tokens, ids, text`` from rows with ``id, n_tokens, ids``.

    Every id is joined with its piece of text in the vocabulary, a table of fixed
    size that goes to every task.  Bytes that are not valid UTF-8 become
    replacement characters.
    """
    pieces = byte_pieces(tokenizer_text(tokenizer_path))
    table = encoded_docs.sparkSession.sparkContext.broadcast(pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.binary()))

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2):
            ids = batch.column(2)
            flat = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
            texts = _grouped(table.value.take(pa.array(flat)), pc.binary_length(ids).to_numpy() // 4)
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["id", "n_tokens", "ids", "text"])

    id_type = dict(encoded_docs.dtypes)["id"]
    return encoded_docs.select("id", "n_tokens", "ids").mapInArrow(join_pieces, f"id {id_type}, n_tokens long, ids binary, text string")

"""Token counts by a finite-state transducer over text chunks.

The tokenizer is compiled into a deterministic transducer whose transitions are
labelled with the words of the corpus and annotated with the number of tokens
they emit.  Transitions are compiled from the vocabulary when a word first
appears, as a lazily built automaton does.

A text is cut into chunks of fixed size, wherever that falls.  A chunk maps any
state it can start in (an unfinished word) to the state it ends in and the
tokens emitted on the way.  These maps compose associatively, so a scan over
them in any grouping gives the count of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortree.llm.batches import by_size
from cohortree.llm.vocabulary import encoded, tokenizer_text

CHUNK_BYTES = 65_536
#: Compiled transitions that a worker keeps; older ones are dropped and compiled again when needed.
MAX_TRANSITIONS = 1_000_000
SPACES = b" \t\n\r\x0b\x0c"


class ChunkMap(NamedTuple):
    """What a chunk does to any open word before it: close it with ``head``, emit ``tokens``, leave ``tail`` open.

    A chunk without white space has ``closes`` False and only prolongs the open word by ``head``.
    """

    head: bytes
    closes: bool
    tokens: int
    tail: bytes


class Transducer:
    """Word transitions of one tokenizer, each with the number of tokens it emits."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self.emits: dict[bytes, int] = {b"": 0}

    def compile(self, words: Iterable[bytes]) -> None:
        new = [w for w in words if w not in self.emits]
        if len(self.emits) + len(new) > MAX_TRANSITIONS:
            self.emits = {b"": 0}
            new = list(words)
        self.emits.update(zip(new, map(len, encoded(self.tokenizer_json, [w.decode("utf-8", "replace") for w in new])), strict=True))

    def run(self, word: bytes) -> int:
        if word not in self.emits:
            self.compile([word])
        return self.emits[word]

    def chunk_maps(self, chunks: list[bytes]) -> list[ChunkMap]:
        """Maps of all chunks; their words are compiled together."""
        cut = []
        for chunk in chunks:
            words = chunk.split()
            closed = bool(chunk) and (len(words) != 1 or chunk[0] in SPACES or chunk[-1] in SPACES)
            if not closed:
                cut.append((words[0] if words else b"", False, [], b""))
                continue
            head = b"" if chunk[0] in SPACES else words.pop(0)
            tail = b"" if chunk[-1] in SPACES or not words else words.pop()
            cut.append((head, True, words, tail))
        self.compile({w for _, _, words, _ in cut for w in words})
        emits = self.emits
        return [ChunkMap(head, closes, sum(map(emits.__getitem__, words)), tail) for head, closes, words, tail in cut]

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        if not first.closes:
            return ChunkMap(first.head + second.head, second.closes, second.tokens, second.tail)
        if not second.closes:
            return first._replace(tail=first.tail + second.head)
        return ChunkMap(first.head, True, first.tokens + self.run(first.tail + second.head) + second.tokens, second.tail)

    def scan(self, maps: list[ChunkMap]) -> ChunkMap:
        """The composition of all maps, taken pairwise in a balanced tree."""
        while len(maps) > 1:
            pairs = [self.compose(*maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(pairs) * 2:]
        return maps[0] if maps else ChunkMap(b"", False, 0, b"")

    def count(self, total: ChunkMap) -> int:
        """Tokens of a text whose chunks compose to ``total``: both of its outer words end with the text."""
        return self.run(total.head) + total.tokens + self.run(total.tail)


_COMPILED: dict[str, Transducer] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``id, n_bytes, n_tokens`` for each row of ``docs`` (``id``, ``text``); null texts count as empty.

    The tokenizer must drop white space, so that a text's tokens are those of its words.
    Rows are independent: repeated ids and texts each give their own row.
    """
    text = tokenizer_text(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _COMPILED.setdefault(text, Transducer(text))
        for batch in by_size(batches, 1):
            texts = [x or b"" for x in batch.column(1).cast(pa.binary()).to_pylist()]
            cuts = [[t[i:i + CHUNK_BYTES] for i in range(0, len(t), CHUNK_BYTES)] for t in texts]
            maps = iter(transducer.chunk_maps([c for chunks in cuts for c in chunks]))
            totals = [transducer.count(transducer.scan([next(maps) for _ in chunks])) for chunks in cuts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.cast(pa.array([len(t) for t in texts]), pa.int64()), pa.array(totals, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    return docs.select("id", "text").mapInArrow(count, f"id {dict(docs.dtypes)['id']}, n_bytes long, n_tokens long")

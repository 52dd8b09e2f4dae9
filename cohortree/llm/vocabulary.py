"""Loading of public tokenizer files inside Spark tasks.

The file's text travels with the task, so executors need no copy of the file.
Each Python worker parses a tokenizer once and keeps it.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable
from pathlib import Path


def tokenizer_text(path: str) -> str:
    """Content of a tokenizer file in JSON form, without its truncation and padding settings."""
    return json.dumps(json.loads(Path(path).read_text(encoding="utf-8")) | {"truncation": None, "padding": None})


@functools.lru_cache(maxsize=4)
def tokenizer(text: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(text)


def encoded(text: str, words: Iterable[str]) -> list[list[int]]:
    """Token ids of each word, without begin or end tokens."""
    return [x.ids for x in tokenizer(text).encode_batch_fast(list(words), add_special_tokens=False)]


def special_strings(text: str) -> list[str]:
    """Strings that the tokenizer cuts out of a text before it splits the rest into words."""
    return sorted((x["content"] for x in json.loads(text)["added_tokens"]), key=len, reverse=True)


def byte_pieces(text: str) -> dict[int, bytes]:
    """The bytes that each id of a byte-level vocabulary stands for.

    Such vocabularies write printable bytes as themselves and the others as
    the characters from U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    content = json.loads(text)
    pieces = {i: bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
              for token, i in content["model"]["vocab"].items()}
    return pieces | {x["id"]: x["content"].encode() for x in content["added_tokens"]}

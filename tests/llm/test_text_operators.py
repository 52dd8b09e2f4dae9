"""Token counts, encoding, shards, decontamination and archives against plain single-machine versions."""

from __future__ import annotations

import gzip
import os
import re
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortree.llm import bpe, decontamination, sharding, token_counts, vocabulary, warc
from cohortree.session import shared_dir

#: Invented texts with odd content: empty, blank, very long, repeated, mixed scripts, special strings.
TEXTS = [
    None, "", " ", "\n\n  \t", "Hello world", "Hello world", "it's  we'll\n\nDON'T 123 4.5!!", "caf\u00e9 cafe\u0301 \u00a0x\u2003y\u0085z",
    "a  <|endoftext|>b <|endoftext|>", "\u65e5\u672c\u8a9e \ud55c\uad6d\uc5b4 \U0001f600\U0001f600", "x" * 70_000 + " tail " + "y" * 70_000, "word " * 40_000,
    "\x1c\x1f mid\x1cdle \x0b\x0c end ", "tab\tthen  two  spaces   three",
]


def _docs(spark, texts, extra=False):
    rows = [(i, t, "note") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, n_tokens string").repartition(3)
    return df if extra else df.drop("n_tokens")


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(spark, monkeypatch):
    path = _tokenizer("word_bpe_49k.json")
    plain = vocabulary.tokenizer(vocabulary.tokenizer_text(path))
    got = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(_docs(spark, TEXTS, extra=True), path).collect()}
    assert got == {i: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


def test_chunk_maps_compose_in_any_grouping():
    transducer = token_counts.Transducer(vocabulary.tokenizer_text(_tokenizer("word_bpe_49k.json")))
    data = "  some caf\u00e9 words, cut any\u00adwhere ".encode()
    whole = transducer.count(transducer.scan(transducer.chunk_maps([data])))
    for size in range(1, 12):
        maps = transducer.chunk_maps([data[i:i + size] for i in range(0, len(data), size)])
        left = maps[0]
        for one in maps[1:]:
            left = transducer.compose(left, one)
        assert transducer.count(left) == transducer.count(transducer.scan(maps)) == whole


@pytest.mark.parametrize("common_words", [0, 1_000_000])
def test_encoding_round_trip(spark, monkeypatch, common_words):
    monkeypatch.setattr(bpe, "MAX_COMMON_WORDS", common_words)
    path = _tokenizer("byte_bpe_50k.json")
    plain = vocabulary.tokenizer(vocabulary.tokenizer_text(path))
    rows = bpe.decode(bpe.encode(_docs(spark, TEXTS), path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["id"]] or ""
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["n_tokens"], row["text"]) == (len(ids), plain.decode(ids, skip_special_tokens=False)) == (len(ids), text)


def test_text_operators_take_empty_tables(spark):
    none = _docs(spark, TEXTS).limit(0)
    assert bpe.encode(none, _tokenizer("byte_bpe_50k.json")).count() == 0
    assert token_counts.count_tokens(none, _tokenizer("word_bpe_49k.json")).count() == 0
    assert decontamination.contamination(none, none).count() == 0
    assert sharding.assign_shards(none.selectExpr("id", "id AS size"), ["id"], "size", 4).count() == 0


def test_word_counts_leave_the_disk_before_texts_are_encoded(spark):
    folder = Path(shared_dir(spark))
    before = set(folder.glob("corpus-*/*"))
    assert bpe.encode(_docs(spark, ["some words", "some words"]), _tokenizer("byte_bpe_50k.json")).count() == 2
    assert [p.name for p in set(folder.glob("corpus-*/*")) - before] == ["blocks"]


def test_shards_are_contiguous_gapless_and_balanced(spark):
    sizes = [8] * 500 + [900] + [17] * 300 + [8]
    rows = spark.createDataFrame([(i // 2, i, s) for i, s in enumerate(sizes)], "key long, shard_note long, size long").repartition(7)
    got = sorted(sharding.assign_shards(rows, ["key", "shard_note"], "size", 5).collect(), key=lambda r: r["shard_note"])
    assert [r["size"] for r in got] == sizes
    shards = [r["shard"] for r in got]
    assert shards == sorted(shards)
    for shard in range(5):
        own = [r for r in got if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(sizes) / 5) <= 900


def _plain_contamination(docs, items, n=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for i, text in enumerate(docs):
        own, hit, found = words(text), set(), set()
        for k, item in enumerate(items):
            w = words(item)
            size = min(n, len(w))
            windows = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} if w else set()
            for j in range(len(own) - size + 1 if size else 0):
                if tuple(own[j:j + size]) in windows:
                    hit.update(range(j, j + size))
                    found.add(str(k))
        out[i] = (len(own), len(hit), sorted(found))
    return out


def test_every_shared_window_is_found(spark):
    rng = np.random.default_rng(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "c\u00e9", "D4", "e"], n))
    items = [text(n) for n in (1, 2, 4, 7, 9, 10, 11, 25, 40)] + ["", None, "!!", "Only Once In This Long Item Of Twelve Words Here Now"]
    items.append(items[7])
    docs = [text(n) for n in (0, 3, 9, 10, 60, 200, 400)] + [None, "--", "x only-once in this long item of twelve words y", "zz " * 3000]
    docs += [text(30) + ", " + items[8].upper() + "; " + text(5), items[7], items[7] + " " + items[7]]
    got = decontamination.contamination(_docs(spark, docs, extra=True), _docs(spark, items)).collect()
    assert {r["id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got} == _plain_contamination(docs, items)


def test_archives_round_trip_with_revisits(spark, tmp_path):
    # Invented pages, among them payloads that look like record starts.
    html = ["<p>a</p>", None, "", "<p>a</p>", "WARC/1.1\r\nWARC-Type: fake\r\n\r\n\r\n\r\n", "\u00fc" * 50_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x.example/{i}\n?" if i else None, h, "z") for i, h in enumerate(html)], "page_id long, url string, html string, path string")
    warc.write_archives(pages, str(tmp_path / "archive"))
    rows = warc.read_archives(spark, str(tmp_path / "archive")).collect()
    assert all(r["problem"] is None for r in rows)
    got = {int(r["record_id"][10:-1]): r for r in rows}
    assert len(rows) == len(got) == len(html)
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items() if r["record_type"] == "revisit"} == {
        0: ("revisit", "<urn:page:6>"), 3: ("revisit", "<urn:page:6>"), 1: ("revisit", "<urn:page:2>")}
    for i, r in got.items():
        assert r["payload_bytes"] == len((html[i] or "").encode())
        if r["record_type"] == "response":
            assert bytes(r["payload"]) == (html[i] or "").encode()


def _record(i, body=b"text"):
    return b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(body), body)


@pytest.mark.parametrize("pack", [bytes, lambda x: gzip.compress(x, mtime=0)])
def test_salvage_skips_damage_and_logs_gaps(pack):
    # Deliberately damaged archives: noise in front, a cut record in the middle, a cut one at the end.
    one, two, three = (pack(_record(i, b"body" * 50 + b"%d" % i)) for i in range(3))
    data = b"noise" + one + two[:-30] + three + one[:40]
    rows = list(warc.salvage(data))
    assert [r["record_id"] for r in rows if not r["problem"]] == ["<0>", "<2>"]
    gaps = [(r["start"], r["length"]) for r in rows if r["problem"]]
    assert gaps == [(0, 5), (5 + len(one), len(two) - 30), (len(data) - 40, 40)]
    assert sum(r["length"] for r in rows) == len(data)
    assert list(warc.salvage(b"")) == []


def test_every_record_of_a_gzip_member_is_read():
    # A made-up archive compressed as a whole, with noise between its records.
    data = gzip.compress(_record(1) + _record(2) + b"noise" + _record(3), mtime=0)
    rows = list(warc.salvage(data + data))
    assert [r.get("record_id") for r in rows] == ["<1>", "<2>", None, "<3>"] * 2
    assert [bool(r["problem"]) for r in rows] == [False, False, True, False] * 2
    assert sum(r["length"] for r in rows) == 2 * len(data)


def test_long_damaged_archives_take_linear_time():
    # Made-up records whose lengths do not fit.
    bad = _record(1).replace(b"Content-Length: 4", b"Content-Length: 5") * 60_000
    start = time.monotonic()
    rows = list(warc.salvage(bad + _record(2)))
    assert [r.get("record_id") for r in rows] == [None, "<2>"] and time.monotonic() - start < 10


def test_archive_files_are_cut_by_bytes_and_pages_without_id_are_kept(spark, tmp_path):
    # Made-up pages: many short ones, some of 3 MB, and three without an id, one of which repeats page 1.
    pages = spark.range(40).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.when(
        F.col("id") < 20, F.concat(F.lit("short "), "id")).otherwise(F.repeat(F.format_string("%03d", "id"), 1_000_000)).alias("html"))
    odd = spark.createDataFrame([(None, None, "short 1"), (None, None, "alone"), (None, None, None)], "page_id long, url string, html string")
    folder = tmp_path / "archive"
    warc.write_archives(pages.union(odd).coalesce(1), str(folder))
    assert len(sizes := [f.stat().st_size for f in folder.glob("part-*")]) == 3 and max(sizes) < 50_000_000
    rows = warc.read_archives(spark, str(folder)).drop("payload").collect()
    assert len(rows) == 43 and not any(r["problem"] for r in rows) and len({r["record_id"] for r in rows}) == 43
    without = sorted((r["payload_bytes"], r["record_type"], r["refers_to"]) for r in rows if "uuid" in r["record_id"])
    assert without == [(0, "response", None), (5, "response", None), (7, "revisit", "<urn:page:1>")]

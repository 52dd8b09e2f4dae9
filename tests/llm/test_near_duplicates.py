"""Links, components and fingerprints against plain single-machine versions."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from cohortree.llm import components, simhash


def plain_components(nodes, links):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            if root[a] != least or root[b] != least:
                root[a] = root[b] = least
                changed = True
    return root


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_components_of_chains_stars_and_random_links(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(components, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(-5, 40)] + [(500, i) for i in range(501, 560)] + [(700, 700)]
    links += [(int(a), int(b)) for a, b in rng.integers(1000, 1200, (150, 2))] + [(1001, 1002)] * 3
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = plain_components({n for p in links for n in p}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: c for n, c in want.items() if n in linked}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_near_copies(spark):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefghé"), 5))
    texts = [None, "", " \n", "One", "one", "É x", "a b", "a\x1cb c d e", "A b\tc"]
    for _ in range(25):
        words = [word() for _ in range(300)]
        texts += [" ".join(words)] * 2
        for _ in range(3):
            words[int(rng.integers(300))] = word()
            texts.append(" ".join(words))
    rows = [(7 * i - 20, t, "x") for i, t in enumerate(texts)]
    got = {r["id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "id long, text string, fingerprint string").repartition(4)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len({prints[a] for a, b in links if prints[a] != prints[b]}) > 5
    assert {i: r["component"] for i, r in got.items()} == plain_components(prints, links)


def test_no_close_fingerprint_is_missed(spark):
    rng = np.random.default_rng(3)
    values = {0, -1, -(1 << 63), (1 << 63) - 1}
    for base in rng.integers(-(1 << 63), (1 << 63) - 1, 60).tolist():
        for bits in range(5):
            flipped = base % (1 << 64)
            for b in rng.choice(64, bits, replace=False):
                flipped ^= 1 << int(b)
            values.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for most in (0, 1, 2, 3):
        got = {frozenset(r) for r in simhash.linked_fingerprints(frame, most).collect()}
        assert got == {frozenset((a, b)) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= most}
    with pytest.raises(ValueError):
        simhash.linked_fingerprints(frame, 4)

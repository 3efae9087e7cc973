"""SimHash fingerprints and links against a plain comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fillsight.llm import simhash

SCHEMA = "doc_id bigint, text string, fingerprint string, component_id int, tile string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    component = {i: i for i in prints}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def test_components_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 400, rng.integers(4, 300))) for _ in range(40)]
    for base in texts[:15]:  # edited copies: one word of many changed, and a copy in capitals
        words = base.split()
        texts += [" ".join([*words[:k], "new", *words[k + 1:]]) for k in rng.integers(0, len(words), 4)] + [base.upper()]
    texts += [None, "", " \n\t\x0b", "one", "ONE", "a b c", "a b", "ÉÀ é", "x" * 40_000, " ".join(["again and"] * 50_000)]
    rows = [(7 * i + 3, text, "clash", 1, "clash") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r.doc_id: r for r in simhash.simhash_components(spark, documents).collect()}
    prints = {i: plain_fingerprint(text) for i, text, *_ in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_components(prints)
    assert len(set(plain_components(prints).values())) < len(prints) - 20


def test_small_tiles_give_the_same_groups(spark):
    """Edited copies around a few fingerprints, in tiles of five values."""
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = {0, (1 << 64) - 1}
    for centre in centres.tolist():
        values |= {centre ^ sum(1 << int(bit) for bit in set(rng.integers(0, 64, 3))) for _ in range(25)}
    signed = {np.array([v], np.uint64).view(np.int64)[0].item(): v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    links = simhash.fingerprint_links(frame, tile_values=5).collect()
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 4 for r in links)
    expected = plain_components({v: v for v in values})
    component = {v: v for v in values}
    for _ in values:
        for r in links:
            a, b = signed[r.a], signed[r.b]
            component[a] = component[b] = min(component[a], component[b])
    assert component == expected


def test_a_group_of_copies_makes_few_links():
    centre = np.uint64(0x0F0F_1234_5678_9ABC)
    group = np.array([centre ^ np.uint64(1 << i) ^ np.uint64(1 << j) for i in range(64) for j in range(i)], np.uint64)
    a, b = simhash.tile_links(group, group)
    assert len(a) < 2 * len(group)
    assert (np.bitwise_count(a ^ b) <= 4).all()


def test_odd_tables(spark):
    assert simhash.simhash_components(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (2, None), (9, "")], "doc_id bigint, text string")
    found = simhash.simhash_components(spark, odd).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (2, 2), (5, 5), (5, 5), (9, 2)]


@pytest.mark.parametrize("words, expected", [(0, 0), (1, 1), (5, 5)])
def test_shingles_of_short_texts(words, expected):
    text = " ".join("abcdefgh"[:words])
    assert simhash.simhash(text.encode()) == plain_fingerprint(text)

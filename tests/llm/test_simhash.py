from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import xxhash

from cohortlens.llm.simhash import near_duplicates, near_links


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(nodes: list[int], links: set[tuple[int, int]]) -> set[frozenset[int]]:
    group = {n: {n} for n in nodes}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {frozenset(g) for g in group.values()}


def test_documents_group_as_all_pairs_do(corpus):
    base = " ".join(f"word{i}" for i in range(300))
    texts = [base, base.replace("word7 ", "other "), base.upper(), "", None, " \t\n", "Two words", "two\twords", "x", base + " end", "a b c d", "a b c d", "é ß Ä"]
    rows = [(i * 3, text) for i, text in enumerate(texts)]
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(corpus(rows)).collect()}
    prints = {i: _fingerprint(text) for i, text in rows}
    assert {i: f for i, (f, _) in got.items()} == prints
    links = {(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4}
    assert {i: c for i, (_, c) in got.items()} == {i: min(g) for g in _groups(list(prints), links) for i in g}


def test_links_join_what_few_bits_part(corpus, spark):
    random = np.random.default_rng(1)
    seeds = random.integers(0, 2**63, 40, dtype=np.uint64)
    nodes = set(seeds.tolist())
    for _ in range(600):
        value = int(random.choice(list(nodes)))
        for bit in random.choice(64, random.integers(1, 7), replace=False):
            value ^= 1 << int(bit)
        nodes.add(value)
    signed = [n - 2**64 if n >= 2**63 else n for n in nodes]
    found = {(r["a"] % 2**64, r["b"] % 2**64) for r in near_links(spark.createDataFrame([(n,) for n in signed], "node long")).collect()}
    close = {(a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= 4}
    assert _groups(list(nodes), found) == _groups(list(nodes), close)


def test_repeated_rows_null_ids_and_empty_tables(corpus):
    rows = [(None, "same old text"), (5, "same old text"), (5, "same old text"), (None, "alone here")]
    got = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicates(corpus(rows)).collect()), key=str)
    assert got == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert near_duplicates(corpus([])).count() == 0

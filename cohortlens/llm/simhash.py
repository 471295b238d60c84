"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared through anchor points. The 64 bits are cut into sections of 23, 23 and 18 bits. If two
fingerprints differ in at most 4 bits, they differ in at most one bit of the first section, or of the second, or
not at all in the third (2 + 2 + 1 bits would be 5). The anchors of a 23-bit section are the 4,096 words of the binary
Golay code: every section value lies within 3 bits of exactly one of them, its home. Each fingerprint is sent to all
anchors within 3 + 1 bits, so it meets every other one that differs in one bit at that one's home. In the third
section each value is its own anchor. No link is missed, and each anchor's fingerprints are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.shared import checkpointed
from cohortlens.llm.links import local_roots, smallest_of_component

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
COVERED, SECTION = 3, 23
#: Fingerprints of one anchor that are compared in one block, and rows that one group of blocks holds on average.
BLOCK, GROUP_ROWS = 4096, 50_000


def fingerprints(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """SimHash fingerprint of each text as a signed long: bit i is set if it is set in over half the shingle hashes.

    Words are runs without ASCII white space, with A-Z lower-cased; a text of fewer words is one shingle; a null text or one
    without words has fingerprint 0.
    """

    def of(value: str | None) -> int:
        words = value.encode("utf-8", "surrogatepass").lower().split() if value else []
        if not words:
            return 0
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle_words + 1)]
        stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[i:j], seed) for i, j in zip(starts, stops, strict=True)], dtype="<u8")
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 65_536):
            ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([of(value) for value in batch], dtype="int64")

    return fingerprint(text)


def _golay_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """The remainder of each 23-bit power of two, and by remainder the error words of up to 4 bits that lead to a code word."""
    remainder = np.zeros(SECTION, np.int64)
    for bit in range(SECTION):
        value = 1 << bit
        for high in range(SECTION - 1, 10, -1):
            if value >> high & 1:
                value ^= GOLAY << (high - 11)
        remainder[bit] = value
    errors, syndromes = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    top = [np.full(1, -1)]
    for _ in range(COVERED + 1):
        more = [(errors[-1][top[-1] < bit] | 1 << bit, syndromes[-1][top[-1] < bit] ^ remainder[bit], np.full((top[-1] < bit).sum(), bit)) for bit in range(SECTION)]
        for into, part in zip((errors, syndromes, top), zip(*more, strict=True), strict=True):
            into.append(np.concatenate(part))
    error, syndrome = np.concatenate(errors), np.concatenate(syndromes)
    order = np.argsort(syndrome, kind="stable")
    return remainder, np.split(error[order], np.searchsorted(syndrome[order], np.arange(1, 2048)))


def _visits(values: np.ndarray, remainder: np.ndarray, errors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For 23-bit values: index of the value, anchor within 4 bits, and whether that anchor is the value's home."""
    syndrome = np.zeros(len(values), np.int64)
    for bit in range(SECTION):
        syndrome ^= np.where(values >> bit & 1, remainder[bit], 0)
    counts = np.array([len(x) for x in errors])
    starts = np.cumsum(counts) - counts
    index = np.repeat(np.arange(len(values)), counts[syndrome])
    nth = np.arange(len(index)) - np.repeat(np.cumsum(counts[syndrome]) - counts[syndrome], counts[syndrome])
    error = np.concatenate(errors)[starts[syndrome[index]] + nth]
    return index, values[index] ^ error, np.bitwise_count(error) <= COVERED


def _at_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each fingerprint once for every anchor that it visits."""
    remainder, errors = _golay_tables()
    for batch in batches:
        prints = batch["node"].to_numpy("int64")
        bits = prints.view(np.uint64)
        for section in (0, 1):
            index, anchor, home = _visits((bits >> np.uint64(section * SECTION) & np.uint64(2**SECTION - 1)).astype(np.int64), remainder, errors)
            yield pd.DataFrame({"anchor": anchor * 4 + section, "home": home, "node": prints[index]})
        last = (bits >> np.uint64(2 * SECTION)).astype(np.int64) * 4 + 2
        yield pd.DataFrame({"anchor": last, "home": True, "node": prints})


def _linked(homes: np.ndarray, others: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the close pairs between two sets join, at most one for each fingerprint and block."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(others), 1024):
        part = others[at : at + 1024]
        i, j = np.nonzero(np.bitwise_count(homes[:, None] ^ part[None, :]) <= max_bits)
        if len(i):
            both = np.concatenate([homes, part])
            root = local_roots(len(both), i, j + len(homes))
            moved = np.flatnonzero((both[root] != both))
            kept.append((both[moved], both[root[moved]]))
    empty = np.zeros(0, np.uint64)
    return tuple(np.concatenate([k[side] for k in kept]) if kept else empty for side in (0, 1))


def _own_cut(cuts: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(cuts)).cast("int")


def _every_cut(cuts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(cuts).cast("int") - 1))


def near_links(nodes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints (node) that join exactly those within max_bits, directly or in steps.

    An anchor with more than BLOCK fingerprints is cut into blocks of both sides, so that no task gets a whole hot anchor.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the sections guarantee links of up to 4 bits")
    visits = nodes.select("node").mapInPandas(_at_anchors, "anchor long, home boolean, node long").transform(checkpointed)
    sizes = visits.groupBy("anchor").agg(F.count("*").alias("n"), F.count_if("home").alias("n_home"))
    total = visits.count()
    # at most 2 x 4,096 + 2^18 anchors exist, whatever the number of documents
    hot = F.broadcast(sizes.where(F.col("n") > BLOCK).select("anchor", F.ceil(F.col("n") / BLOCK).cast("int").alias("cuts"), F.ceil(F.col("n_home") / BLOCK).cast("int").alias("home_cuts")))
    cut = visits.join(hot, "anchor", "left").withColumns({"cuts": F.coalesce("cuts", F.lit(1)), "home_cuts": F.greatest(F.coalesce("home_cuts", F.lit(1)), F.lit(1))})
    as_home = cut.where("home").select("anchor", F.lit(True).alias("home"), "node", _own_cut("home_cuts").alias("row"), _every_cut("cuts").alias("col"))
    as_visitor = cut.select("anchor", F.lit(False).alias("home"), "node", _every_cut("home_cuts").alias("row"), _own_cut("cuts").alias("col"))
    groups = max(1, total // GROUP_ROWS * 2)
    rows = as_home.union(as_visitor).withColumn("slot", F.pmod(F.xxhash64("anchor", "row", "col"), F.lit(groups)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["anchor", "row", "col", "home"], kind="stable")
        key = group[["anchor", "row", "col"]].to_numpy()
        prints, home = group["node"].to_numpy("int64").view(np.uint64), group["home"].to_numpy(bool)
        edges = np.flatnonzero(np.any(key[1:] != key[:-1], axis=1)) + 1
        starts, stops = np.r_[0, edges], np.r_[edges, len(key)]
        found = []
        for i, j in zip(starts.tolist(), stops.tolist(), strict=True):
            first_home = i + int((~home[i:j]).sum())
            if i < first_home < j and (j - i > 2 or prints[i] != prints[i + 1]):
                found.append(_linked(prints[first_home:j], prints[i:first_home], max_bits))
        a, b = (np.concatenate([f[side] for f in found]) if found else np.zeros(0, np.uint64) for side in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    return rows.groupBy("slot").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed long) and component_id, the smallest doc_id it reaches by links.

    Two documents link if their fingerprints differ in at most max_bits bits. Rows that repeat a doc_id each count as a
    document and get a row; a null doc_id is larger than all others, so a component of such rows alone has a null component_id.
    """
    prints = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("node")).transform(checkpointed)
    nodes = prints.groupBy("node").agg(F.min("doc_id").alias("id")).transform(checkpointed)
    placed = smallest_of_component(nodes, near_links(nodes, max_bits))
    return prints.join(placed, "node").select("doc_id", F.col("node").alias("fingerprint"), F.col("component").alias("component_id"))

"""Removal of long byte strings that an earlier document already holds.

The strings of a corpus are sorted in two steps, as deep-shallow suffix sorting does. The shallow step brings together strings that agree
in `ANCHOR` bytes: of all places in a string, the one whose bytes have the smallest hash is its anchor, so equal strings have equal anchors
and neighbours mostly share one. Anchors that only one document holds leave the comparison at this point. The deep step takes the
strings around each remaining anchor in order of doc_id and tells them apart with a blind trie, which compares every string in full
with just one other. Copies of a whole earlier text go without a comparison of their strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR = 16
BLOCK = 1 << 20
SPANS = ["doc_id", "digest", "start", "stop"]
ANY = 0  # in place of a text's digest where its doc_id has no other text


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 48-bit hash of the ANCHOR bytes from each place on. Anchors with equal hashes only cost a comparison."""
    found, factor, width = data.astype(np.uint64) + np.uint64(1), np.array([0x9E3779B97F4A7C15], np.uint64), 1
    while width < ANCHOR:
        found, factor, width = found[:-width] * factor + found[width:], factor * factor, 2 * width
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found >> np.uint64(16)


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of `length` bytes that share an anchor: first start, last start + 1 and the anchor's hash."""
    parts = []
    for base in range(0, len(data) - length + 1, BLOCK):
        hashes = _hashes(np.frombuffer(data, np.uint8, min(BLOCK + length - 1, len(data) - base), base))
        place = np.uint64(2 * BLOCK - 1)
        least, width, windows = (hashes << np.uint64(21) & ~place) | np.arange(len(hashes), dtype=np.uint64), 1, length - ANCHOR + 1
        while width < windows:
            step = min(width, windows - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        at = (least & place).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        parts.append((base + starts, base + np.append(starts[1:], len(at)), hashes[at[starts]].view(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*parts)) if parts else (np.empty(0, np.int64),) * 3


class BlindTrie:
    """Strings of equal length, each with the document that brought it first. Inner nodes hold only the byte at which their strings part."""

    def __init__(self) -> None:
        self.root = None

    def first(self, string: bytes, doc_id: int) -> int:
        """The document that brought the string first, which is this one if it is new."""
        if self.root is None:
            self.root = (string, doc_id)
            return doc_id
        node = self.root
        while isinstance(node, list):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            return node[1]
        apart = int.from_bytes(node[0]) ^ int.from_bytes(string)
        depth, other = len(string) - (apart.bit_length() + 7) // 8, node[0]
        above, node = None, self.root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node, list) and node[0] == depth:
            node[1][string[depth]] = (string, doc_id)
            return doc_id
        branch = [depth, {other[depth]: node, string[depth]: (string, doc_id)}]
        if above:
            above[1][string[above[0]]] = branch
        else:
            self.root = branch
        return doc_id


class _Group:
    """The surroundings of one anchor, seen in order of doc_id."""

    def __init__(self, length: int) -> None:
        self.length, self.seen, self.waiting, self.trie = length, {}, [], BlindTrie()

    def repeated(self, around: bytes, doc_id: int) -> list[tuple[int, int]]:
        """Runs (first, last + 1) of strings that a smaller doc_id holds. Strings enter the trie once two surroundings differ."""
        count = len(around) - self.length + 1
        if self.seen.setdefault(around, doc_id) < doc_id:
            return [(0, count)]
        if len(self.seen) == 1:
            self.waiting = [(around, doc_id)]
            return []
        for text, first in self.waiting:
            for at in range(len(text) - self.length + 1):
                self.trie.first(text[at : at + self.length], first)
        self.waiting, runs = [], []
        for at in range(count):
            if self.trie.first(around[at : at + self.length], doc_id) < doc_id:
                if runs and runs[-1][1] == at:
                    runs[-1] = (runs[-1][0], at + 1)
                else:
                    runs.append((at, at + 1))
        return runs


def _packed(length: int, buckets: int):
    """The anchors of a batch of documents, those of one bucket in one row; bucket and anchor together have the anchor's 48 bits."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors(data.as_py(), length)[2]) for data in batch["data"]]
            anchor = np.concatenate([np.empty(0, np.int64), *found])
            doc_id = np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found])
            bucket = (anchor >> 32) * buckets >> 16
            yield _rows(bucket.astype(np.int32), "bucket", {"anchor": anchor.astype(np.int32), "doc_id": doc_id})

    return pack


def _of_several(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of one bucket that more than one document holds, with their documents."""
    anchor, doc_id = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(anchor)
    anchor, doc_id = anchor[order], doc_id[order]
    opens = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
    several = np.minimum.reduceat(doc_id, opens) < np.maximum.reduceat(doc_id, opens)
    keep = np.repeat(several, np.diff(np.append(opens, len(anchor))))
    return anchor[keep], doc_id[keep]


def _rows(key: np.ndarray, name: str, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per key with the values of each column that go with it."""
    order = np.argsort(key, kind="stable")
    filled, first = np.unique(key[order], return_index=True)
    offsets = pa.array(np.append(first, len(key)), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(filled), *(pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns.values())], [name, *columns])


def _part_of(doc_id: np.ndarray, parts: int) -> np.ndarray:
    """A number below `parts` for each document, evenly spread."""
    mixed = doc_id.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _groups(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """The anchors and documents of each bucket or part, from packed rows in its order."""
    current, rows = None, []
    for batch in batches:
        for key, anchor, doc_id in zip(batch[name].to_pylist(), batch["anchor"], batch["doc_id"]):
            if rows and key != current:
                yield rows
                rows = []
            current = key
            rows.append((anchor.values.to_numpy(), doc_id.values.to_numpy()))
    if rows:
        yield rows


def _shared(parts: int):
    """The anchors that documents share with others, from packed rows in order of their buckets. Those of many documents go in one row."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def packed() -> pa.RecordBatch:
            anchor, doc_id = (np.concatenate(column) for column in zip(*found))
            order = np.argsort(doc_id)  # equal numbers in a row are shuffled as few bytes
            anchor, doc_id = anchor[order], doc_id[order]
            return _rows(_part_of(doc_id, parts), "part", {"anchor": anchor, "doc_id": doc_id})

        for rows in _groups(batches, "bucket"):
            found.append(_of_several(rows))
            size += len(found[-1][0])
            if size > 4 * BLOCK:
                yield packed()
                found, size = [], 0
        if found:
            yield packed()

    return share


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its shared anchors, from packed rows in order of their parts."""
    for rows in _groups(batches, "part"):
        anchor, doc_id = (np.concatenate(column) for column in zip(*rows))
        yield _rows(doc_id, "doc_id", {"anchors": anchor})


def _surroundings(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, digest, data, wanted, copies, several in zip(*(batch[name] for name in ("doc_id", "digest", "data", "anchors", "copies", "several"))):
                if not wanted.is_valid or digest.as_py() in copies.as_py():
                    continue
                text = data.as_py()
                starts, stops, found = anchors(text, length)
                keep = np.isin(found.astype(np.int32), wanted.values.to_numpy())
                places: dict[tuple[int, bytes], list[int]] = {}
                for start, stop, anchor in zip(starts[keep].tolist(), stops[keep].tolist(), found[keep].tolist()):
                    places.setdefault((anchor, text[start : stop + length - 1]), []).append(start)
                if not places:
                    continue
                kept, around = zip(*places)
                columns = [
                    pa.array([doc_id.as_py()] * len(places), pa.int64()),
                    pa.array([digest.as_py() if several.as_py() else ANY] * len(places), pa.int64()),
                    pa.array(kept, pa.int64()),
                    pa.array([at[0] for at in places.values()], pa.int64()),
                    pa.array([at[1:] or None for at in places.values()], pa.list_(pa.int64())),
                    pa.array(around, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "anchor", "place", "more", "around"])

    return cut


def _uniform(batch: pa.RecordBatch) -> np.ndarray:
    """Rows of anchors whose surroundings are all equal. Not those of the first and last anchor, which other batches may have, too."""
    anchor, around = batch["anchor"].to_numpy(), batch["around"]
    same = anchor[1:] == anchor[:-1]
    group = np.append(0, np.cumsum(~same))
    uniform = np.ones(group[-1] + 1, bool)
    uniform[group[1:][same & ~pc.equal(around[1:], around[:-1]).to_numpy(zero_copy_only=False)]] = False
    uniform[[0, -1]] = False
    return uniform[group]


def _whole(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Spans of whole surroundings in rows where each anchor's are all equal: an earlier document has them unless it is the first."""
    anchor, doc_id = batch["anchor"].to_numpy(), batch["doc_id"].to_numpy()
    opens = np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]
    first = doc_id[opens][np.cumsum(opens) - 1]
    later = batch.filter(pa.array(doc_id > first))
    parents = pc.list_parent_indices(later["more"]).to_numpy()
    row = np.concatenate([np.arange(len(later)), parents])
    start = np.concatenate([later["place"].to_numpy(), pc.list_flatten(later["more"]).to_numpy()])
    stop = start + pc.binary_length(later["around"]).to_numpy()[row]
    return pa.RecordBatch.from_arrays([later["doc_id"].take(pa.array(row)), later["digest"].take(pa.array(row)), pa.array(start, pa.int64()), pa.array(stop, pa.int64())], SPANS)


def _repeated(length: int):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group = None, None
        for batch in batches:
            if not len(batch):
                continue
            uniform = _uniform(batch)
            yield _whole(batch.filter(pa.array(uniform)))
            batch, out = batch.filter(pa.array(~uniform)), []
            for doc_id, digest, anchor, place, more, around in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != current:
                    current, group = anchor, _Group(length)
                for start, stop in group.repeated(around, doc_id):
                    out += [(doc_id, digest, at + start, at + stop + length - 1) for at in (place, *(more or ()))]
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], SPANS)

    return judge


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per row of docs: doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes) and kept_sha256.

    A byte goes if a string of `length` bytes (more than ANCHOR) over it also starts in a document with a smaller doc_id. Strings are
    judged on the texts as they came and never cross documents. Null texts are empty. Rows with a null doc_id are neither
    earlier nor later than others and stay whole.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", data.alias("data"), F.xxhash64(data).alias("digest"))

    # several buckets for each partition, so that partitions fill evenly
    buckets = min(1 << 16, 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed = texts.where("doc_id is not null").select("doc_id", "data").mapInArrow(_packed(length, buckets), "bucket int, anchor array<int>, doc_id array<long>")
    shared = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared(buckets), "part int, anchor array<int>, doc_id array<long>")
    wanted = shared.repartition("part").sortWithinPartitions("part").mapInArrow(_by_document, "doc_id long, anchors array<int>")
    sizes = texts.where("doc_id is not null").select("doc_id", "digest", F.octet_length("data").cast("long").alias("stop"))
    sizes = sizes.join(sizes.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest")
    copied = (F.col("doc_id") > F.col("first")) & (F.col("stop") >= length)
    versions = sizes.groupBy("doc_id").agg(F.collect_set(F.when(copied, F.col("digest"))).alias("copies"), (F.min("digest") < F.max("digest")).alias("several"))
    wanted = wanted.join(versions, "doc_id")
    around = texts.join(wanted, "doc_id", "left").mapInArrow(_surroundings(length), "doc_id long, digest long, anchor long, place long, more array<long>, around binary")
    sorted_around = around.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    spans = sorted_around.mapInArrow(_repeated(length), "doc_id long, digest long, start long, stop long")
    spans = spans.union(sizes.where(copied).select("doc_id", "digest", F.lit(0).cast("long"), "stop"))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "start", "stop")).alias("spans"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary, kept_sha256 string")
    def cut(data: pd.Series, digest: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own, found in zip(data, digest, spans, strict=True):
            gone = _merged([(s["start"], s["stop"]) for s in found if s["digest"] in (ANY, own)] if found is not None else [])
            ends = [0, *(stop for _, stop in gone)]
            rest = b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in gone), len(text)]))
            out.append((len(text) - len(rest), len(gone), rest, hashlib.sha256(rest).hexdigest()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept", "kept_sha256"])

    found = texts.join(spans, "doc_id", "left").select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "digest", "spans").alias("cut"))
    return found.select("doc_id", "n_bytes", "cut.*")

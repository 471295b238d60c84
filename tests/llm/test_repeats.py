from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from cohortlens.llm import repeats
from cohortlens.llm.repeats import without_repeats


def _expected(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    texts = [(i, (text or "").encode()) for i, text in rows]
    for i, data in texts:
        for at in range(len(data) - length + 1) if i is not None else ():
            piece = data[at : at + length]
            first[piece] = min(i, first.get(piece, i))
    out = []
    for i, data in texts:
        gone = [False] * len(data)
        for at in range(len(data) - length + 1) if i is not None else ():
            if first[data[at : at + length]] < i:
                gone[at : at + length] = [True] * length
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def test_bytes_go_as_a_plain_search_says(corpus):
    random.seed(9)
    parts = ["".join(random.choices("abé ", k=random.randint(5, 40))) for _ in range(12)]
    rows = [(random.randint(0, 60), "".join(random.choices(parts, k=random.randint(0, 8)))) for _ in range(50)]
    rows += [(None, parts[0] * 3), (70, None), (71, ""), (72, "a" * 500), (73, "a" * 300), rows[0], rows[1]]
    got = without_repeats(corpus(rows), 20).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=str) == _expected(rows, 20)
    assert without_repeats(corpus([])).count() == 0


def test_long_texts_have_the_same_anchors_in_every_block(monkeypatch):
    random.seed(3)
    text = "".join(random.choices("ab", k=700)).encode() + b"c" * 200

    def of_each_start() -> list[int]:
        starts, stops, found = repeats.anchors(text, 40)
        return np.repeat(found, stops - starts).tolist()

    whole = of_each_start()
    monkeypatch.setattr(repeats, "BLOCK", 64)
    assert len(whole) == len(text) - 39
    assert of_each_start() == whole


def test_anchors_of_one_bucket_meet_across_batches():
    def packed(bucket, anchor, doc_id):
        return pa.RecordBatch.from_pydict({"bucket": [bucket], "anchor": [anchor], "doc_id": [doc_id]}, pa.schema({"bucket": pa.int32(), "anchor": pa.list_(pa.int32()), "doc_id": pa.list_(pa.int64())}))

    batches = [packed(0, [1, 2, 4, 4], [1, 1, 1, 1]), packed(0, [2, 3, -5], [2, 2, 2]), packed(0, [-5, 2], [3, 3]), packed(1, [1, 3], [3, 1])]
    found = [(row["doc_id"], sorted(row["anchors"])) for batch in repeats._by_document(repeats._shared(1)(iter(batches))) for row in batch.to_pylist()]
    assert found == [(1, [2]), (2, [-5, 2]), (3, [-5, 2])]
    assert list(repeats._by_document(repeats._shared(1)(iter([])))) == []


def test_shared_anchors_of_many_documents_travel_in_few_rows(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 100)
    docs = np.arange(1000)
    batches = [repeats._rows(np.full(1000, bucket, np.int32), "bucket", {"anchor": np.full(1000, 7, np.int32), "doc_id": docs}) for bucket in range(20)]
    rows = [row for batch in repeats._shared(4)(iter(batches)) for row in batch.to_pylist()]
    assert len(rows) == 20 * 4
    assert sorted(doc_id for row in rows for doc_id in row["doc_id"]) == sorted([*range(1000)] * 20)

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from cohortlens.llm.lines import _lower_ascii, _shared, line_bitmaps, without_shared_lines

WHITE = " \t\n\x0b\f\r"


def _expected(rows: list[tuple], least: int) -> list[tuple]:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add((i, text))
    lost = {k for k, v in holders.items() if k and len(v) >= least}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in lost]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_lines_go_as_a_plain_count_says(corpus):
    random.seed(3)
    pool = ["Menu", " menu\t", "É", "é", "Share this", "", "rare", "once more", "\x0bMENU\r"]
    rows = [(i, "\n".join(random.choices(pool, k=random.randint(1, 9)) + [f"own {i}"] * (i % 2))) for i in range(60)]
    rows += [(None, "menu\nx"), (None, None), (7, rows[7][1]), (8, "other text\nmenu"), (99, ""), (98, "tail\n\n")]
    got = without_shared_lines(corpus(rows), 10).select("row.doc_id", "n_lines", "n_dropped", F.coalesce("kept", F.lit(""))).collect()
    assert sorted(map(tuple, got), key=str) == _expected(rows, 10)


def test_bitmap_keeps_the_other_lines(corpus):
    rows = [(i, f"top {i}\nshared\nmiddle {i}\nshared") for i in range(4)]
    for row in line_bitmaps(corpus(rows), 4).collect():
        assert (row["n_dropped"], zlib.decompress(row["keep"])) == (2, bytes([0b10101111]))
    assert without_shared_lines(corpus([])).count() == 0


def test_ranges_cut_anywhere_give_the_same_lines():
    rows = pd.DataFrame([(key, 0, doc, 0, at) for key, docs in ((1, 3), (2, 14), (3, 5), (4, 5)) for doc in range(docs) for at in range(doc % 3 + 1)], columns=["h1", "h2", "doc_id", "digest", "position"])
    for cut in range(1, len(rows)):
        for size in (1, 4, 1000):
            parts = []
            for part in (rows[:cut], rows[cut:]):
                parts += list(_shared(5)(part[i : i + size] for i in range(0, len(part), size)))
            out = pd.concat(parts)
            sure, open_ = out[out["sure"].astype(bool)], out[~out["sure"].astype(bool)]
            joined = {key for key, group in open_.groupby("h1") if group["doc_id"].nunique() >= 5 or key in set(sure["h1"])}
            kept = pd.concat([sure, open_[open_["h1"].isin(joined)]])
            assert sorted(kept["h1"]) == sorted(rows.loc[rows["h1"] != 1, "h1"]), (cut, size)


def test_large_ids_beside_a_null_id(corpus):
    rows = [(2**60 + n, "shared\nown") for n in range(12)] + [(None, "shared\nown"), (0, "shared\nown")]
    found = without_shared_lines(corpus(rows), 14)
    assert [(r["n_lines"], r["n_dropped"]) for r in found.collect()] == [(2, 2)] * 14


def test_only_ascii_letters_are_lower_cased_and_without_looking_up_each_character(spark):
    df = spark.createDataFrame([("ÀÉ İAZ[@`{ ÜñB\n",), (None,), ("",)], "text string").select(_lower_ascii("text").alias("low"))
    assert [r["low"] for r in df.collect()] == ["ÀÉ İaz[@`{ Üñb\n", None, ""]
    assert "translate(" not in df._jdf.queryExecution().toString()

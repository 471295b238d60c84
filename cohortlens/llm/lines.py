"""Removal of lines that many documents share.

The keys of all lines are sorted by range over the cluster, each key's rows by document and position. A task streams
its range once: a key's rows are held back until it is seen in enough documents, so at most that many documents'
positions are in memory, and a line that a third of all documents hold is spread over as many ranges as it fills. What
leaves the tasks are positions, which become one compressed bitmap per document; texts are not shuffled with the keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from cohortlens.functions.shared import checkpointed

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


@F.arrow_udf(StringType())
def _lower_ascii(text: pa.Array) -> pa.Array:
    """A-Z in lower case, all other characters as they are; much faster than translate, which looks up every character."""
    return pc.ascii_lower(text)


def _identity(doc_id: Column, text: Column) -> list[Column]:
    """doc_id, 0 if null, and a digest of the text and of whether there is an id: rows that repeat an id with another text stay apart.

    Neither is null, for pandas would turn a column with nulls into floats, which can't tell large ids apart."""
    return [F.coalesce(doc_id, F.lit(0)).alias("doc_id"), F.xxhash64(text, doc_id.isNull()).alias("digest")]


def _shared(min_documents: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Streams rows sorted by key and document. `sure` rows belong to keys of enough documents; the others, kept from a
    range's first and last key, are few and need the neighbouring ranges to be judged."""

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        first = True
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            key = rows[["h1", "h2"]].to_numpy("int64")
            starts = np.r_[True, np.any(key[1:] != key[:-1], axis=1)]
            run = np.cumsum(starts) - 1
            who = rows[["doc_id", "digest"]].to_numpy("int64")
            new_document = starts | np.r_[True, np.any(who[1:] != who[:-1], axis=1)]
            documents = np.bincount(run, new_document)
            sure = documents[run] >= min_documents
            last = run == run[-1]
            out = rows[sure & ~last].assign(sure=True)
            if first and not last.all():
                opening = (run == 0) & ~sure
                out = pd.concat([out, rows[opening].assign(sure=False)])
                first = False
            yield out
            tail = rows[last]
            if sure[-1]:  # the key is decided: keep as many documents as make it so again
                nth = np.cumsum(new_document[last])
                done = nth <= nth[-1] - min_documents
                yield tail[done].assign(sure=True)
                tail = tail[~done]
            held = tail
        if held is not None:
            who = held[["doc_id", "digest"]].drop_duplicates()
            yield held.assign(sure=len(who) >= min_documents)

    return stream


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Which lines documents keep when lines of at least min_documents documents go: (doc_id, digest, n_dropped, keep).

    keep is a zlib-compressed bitmap with one bit per line, the first line in the highest bit of the first byte; lines behind
    its end stay. A null doc_id is given as 0; digest tells such rows, and those that repeat a doc_id with another text, apart. Rows
    equal in both count as one document. Texts are split at line feeds, and a null or empty text is one empty line.

    A line's key is the line without ASCII white space at its ends and with A-Z lower-cased; keys shorter than min_length
    code points are never shared. Documents without a shared line have no row.
    """
    key = F.btrim("line", F.lit(WHITE))
    lines = (
        docs.select(*_identity(F.col("doc_id"), F.col("text")), F.posexplode(_lines(_lower_ascii("text"))).alias("position", "line"))
        .select("doc_id", "digest", "position", key.alias("key")).where(F.length("key") >= min_length)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64("key", F.lit(1)).alias("h2"), "doc_id", "digest", "position")
    )
    order = ["h1", "h2", "doc_id", "digest", "position"]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    found = ranges.mapInPandas(_shared(min_documents), "h1 long, h2 long, doc_id long, digest long, position int, sure boolean").transform(checkpointed)
    # at most two keys of fewer than min_documents documents for each range
    edges = found.where("not sure").groupBy("h1", "h2").agg(F.count_distinct(F.struct("doc_id", "digest")).alias("n"))
    decided = found.where("sure").join(F.broadcast(edges.select("h1", "h2")), ["h1", "h2"], "left_semi").select("h1", "h2").distinct()
    known = edges.where(F.col("n") >= min_documents).select("h1", "h2").union(decided)
    late = found.where("not sure").join(F.broadcast(known.distinct()), ["h1", "h2"], "left_semi")
    return (
        found.where("sure").union(late).groupBy("doc_id", "digest")
        .agg(F.collect_set("position").alias("dropped"))
        .select("doc_id", "digest", F.size("dropped").cast("long").alias("n_dropped"), _bitmap("dropped").alias("keep"))
    )


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def packed(positions: np.ndarray) -> bytes:
        keep = np.ones((int(positions.max()) // 8 + 1) * 8, np.uint8)
        keep[positions] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


@F.pandas_udf(StringType())
def _kept(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def kept(text: str | None, bitmap: bytes | None) -> str | None:
        if bitmap is None:
            return text
        lines = (text or "").split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)].tolist()
        keep += [1] * (len(lines) - len(keep))
        return "\n".join(line for line, stays in zip(lines, keep, strict=True) if stays)

    return pd.Series([kept(*x) for x in zip(texts, bitmaps, strict=True)], dtype=object)


def without_shared_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Every row of docs as (row, n_lines, n_dropped, kept): row holds all its columns, kept the text without shared lines.

    kept stays null for a null text that loses no line.
    """
    bitmaps = line_bitmaps(docs, min_documents, min_length).select(F.col("doc_id").alias("b_id"), F.col("digest").alias("b_digest"), "n_dropped", "keep")
    rows = docs.select(F.struct("*").alias("row"), *_identity(F.col("doc_id"), F.col("text")))
    return rows.join(bitmaps, (F.col("doc_id") == F.col("b_id")) & (F.col("digest") == F.col("b_digest")), "left").select(
        "row", F.size(_lines(F.col("row.text"))).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"), _kept("row.text", "keep").alias("kept"),
    )

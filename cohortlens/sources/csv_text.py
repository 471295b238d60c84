"""CSV files of any size as records of text fields.

A quoted field may hold line breaks, so a line of the file need not be a record, and whether it is one depends on all quotes before
it. Files are therefore read twice, in splits: first the quotes of each split are counted, which tells for every split whether it
begins inside a quoted field. Then each split puts its own lines together to records. Only a record that crosses the end of a split
is left in pieces; the few pieces are joined afterwards. One large file thus keeps as many tasks busy as it has splits.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
SPLIT = ["file", "begins"]
PIECES = [*SPLIT, "piece", "first", "record"]
WHOLE, OPENING, MIDDLE, CLOSING = "whole", "opening", "middle", "closing"  # all of a record, or a piece of one


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines in file order, with their split and whether they hold an odd number of quotes."""
    text = F.col("value")
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begins"), text.alias("line"), (quotes % 2 == 1).alias("odd"))


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Puts the lines of each split together; at most one record is held back."""
    split, held, piece, first, quoted = None, [], WHOLE, False, False

    def row(kind: str) -> tuple:
        return *split, kind, first, "\n".join(held)

    for batch in batches:
        out, lines, odd = [], batch["line"].tolist(), batch["odd"].to_numpy(dtype="int64")
        begin = np.flatnonzero((batch[SPLIT] != batch[SPLIT].shift()).any(axis=1)).tolist()
        for start, end in zip(begin, [*begin[1:], len(lines)], strict=True):
            file, begins, inside = batch.loc[start, [*SPLIT, "inside"]]
            if (file, begins) != split:
                if held:
                    out.append(row(MIDDLE if piece == CLOSING else OPENING))
                split, held, piece, first, quoted = (file, begins), [], CLOSING if inside else WHOLE, begins == 0, inside
            open_after = (np.cumsum(odd[start:end]) + quoted) % 2 == 1
            for stop in (np.flatnonzero(~open_after) + start + 1).tolist():
                held += lines[start:stop]
                out.append(row(piece))
                start, held, piece, first = stop, [], WHOLE, False
            held += lines[start:end]
            quoted = bool(open_after[-1])
        yield pd.DataFrame(out, columns=PIECES)
    if held:
        yield pd.DataFrame([row(MIDDLE if piece == CLOSING else OPENING)], columns=PIECES)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(first, record): the text of every record of a CSV file or a folder of them, and whether it is the first of its file.

    Records end with a line feed outside quotes, which is not part of them. Quotes stand around whole fields, and are doubled inside.
    """
    lines = _lines(spark, path)
    before = Window.partitionBy("file").orderBy("begins").rowsBetween(Window.unboundedPreceding, -1)
    odd_splits = lines.groupBy(*SPLIT).agg(F.count_if("odd").alias("odd"))
    starts = odd_splits.select(*SPLIT, (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # one row for each split of the input
    marked = lines.join(F.broadcast(starts), SPLIT).select(*SPLIT, "line", "odd", "inside")
    pieces = marked.mapInPandas(_records, "file string, begins long, piece string, first boolean, record string")
    so_far = Window.partitionBy("file").orderBy("begins", F.col("piece") == OPENING)
    broken = pieces.where(F.col("piece") != WHOLE).withColumn("number", F.count_if(F.col("piece") == OPENING).over(so_far))
    joined = broken.groupBy("file", "number").agg(F.max("first").alias("first"), F.sort_array(F.collect_list(F.struct("begins", "record"))).alias("parts"))
    return pieces.where(F.col("piece") == WHOLE).select("first", "record").union(joined.select("first", F.array_join("parts.record", "\n")))


def _header(spark: SparkSession, path: str, records: DataFrame) -> str | None:
    """The record of column names. Only names with line breaks need more than the first line of a file."""
    line = _lines(spark, path).where("begins = 0").first()
    if line is not None and not line["odd"]:
        return line["line"].removesuffix("\r")
    header = records.where("first").first()
    return header and header["record"]


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every field of a CSV file, or of a folder of them, as text; an empty field is null or an empty text.

    Each file begins with a record of column names, the same in all of them. Lines may end with a carriage return and a line feed.
    Blank lines are left out, unless there is only one column, where they are empty fields.
    """
    records = csv_records(spark, path).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    header = _header(spark, path, records)
    if header is None:
        raise ValueError(f"no column names in {path}")
    names = next(csv.reader(io.StringIO(header.removeprefix("\ufeff"), newline="")))
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    rows = records.where(~F.col("first") & ((F.col("record") != "") | F.lit(len(names) == 1)))
    return rows.select(F.from_csv("record", schema, OPTIONS).alias("r")).select(*(F.col(f"r.c{i}").alias(name) for i, name in enumerate(names)))

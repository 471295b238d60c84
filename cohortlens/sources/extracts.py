"""Extract discovery and reading.

Files are listed non-recursively through the Hadoop file system of the
session (so local folders, HDFS and object stores behave alike).  Names
starting with ``.`` or ``_`` are skipped, the table name is the file stem,
and a folder counts Parquet files and files or folders as Parquet datasets
alike.  Two files with one stem, or a folder without an extract, raise.

Every float column is NaN-normalised (NaN -> null) at read time; no other
value is changed: no trimming, no case change, empty strings stay values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.missing import normalise_nan
from cohortlens.sources.csv_text import read_csv_text

DEFAULT_EXTENSIONS = (".parquet", ".csv")

# Text tokens a CSV writer uses for a missing value; they are read as null.
CSV_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# At most 18 digits, which fit into a bigint; no leading zeros, which codes have.
WHOLE_NUMBER = r"^-?(0|[1-9][0-9]{0,17})\z"
NUMBER = r"^[-+]?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


@dataclass(frozen=True)
class ExtractFiles:
    """Extract file locations: table name -> path, in table-name order."""

    folder: str
    paths: dict[str, str]


def _list_folder(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    out = []
    for status in fs.listStatus(path):
        out.append((str(status.getPath().toString()), bool(status.isDirectory())))
    return out


def find_extract_files(
    spark: SparkSession,
    folder: str,
    extensions: tuple[str, ...] = DEFAULT_EXTENSIONS,
    tables: tuple[str, ...] | list[str] | None = None,
) -> ExtractFiles:
    """List the extracts of ``folder``; optionally keep only the named tables."""
    exts = tuple(e.lower() for e in extensions)
    found: dict[str, str] = {}
    for full, _is_dir in _list_folder(spark, folder):
        name = full.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith((".", "_")):
            continue
        low = name.lower()
        ext = next((e for e in exts if low.endswith(e)), None)
        if ext is None:
            continue
        stem = name[: -len(ext)]
        if tables is not None and stem not in tables:
            continue
        if stem in found:
            raise ValueError(f"two extracts share the table name {stem!r}: {found[stem]} and {full}")
        found[stem] = full
    if not found:
        raise FileNotFoundError(f"no extract found in {folder}")
    if tables is not None:
        missing = sorted(set(tables) - set(found))
        if missing:
            raise FileNotFoundError(f"extracts not found in {folder}: {missing}")
    return ExtractFiles(folder=folder, paths=dict(sorted(found.items())))


def _every(values: Column, pattern: str) -> Column:
    """Whether there are values and all match a pattern."""
    return (F.count(values) > 0) & (F.count_if(~values.rlike(pattern)) == 0)


def is_number(values: Column) -> Column:
    """Aggregate: whether a text column holds numbers only. Codes such as `007` or `1F` are none."""
    return _every(values, NUMBER)


def read_csv_values(spark: SparkSession, path: str) -> DataFrame:
    """A CSV extract as text, with null for empty fields and words that stand for a missing value; all other text as written."""
    raw = read_csv_text(spark, path)
    fields = {name: F.col(f"`{name}`") for name in raw.columns}
    return raw.select(*(F.when(~field.isin(*CSV_NA_TOKENS), field).alias(name) for name, field in fields.items()))


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV extract with whole numbers and fractions where all values of a column are such, and text elsewhere."""
    text = read_csv_values(spark, path)
    fields = [F.col(f"`{name}`") for name in text.columns]
    kinds = text.agg(*(F.when(_every(c, WHOLE_NUMBER), "bigint").when(is_number(c), "double").otherwise("string").alias(f"k{i}") for i, c in enumerate(fields))).first()
    return text.select(*(c.cast(kind).alias(name) for c, kind, name in zip(fields, kinds, text.columns, strict=True)))


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read one extract (Parquet or CSV) with floats NaN-normalised."""
    if path.lower().endswith(".csv"):
        return normalise_nan(_read_csv(spark, path))
    return normalise_nan(spark.read.parquet(path))


def read_extracts(
    spark: SparkSession,
    folder: str,
    tables: tuple[str, ...] | list[str] | None = None,
    extensions: tuple[str, ...] = DEFAULT_EXTENSIONS,
) -> dict[str, DataFrame]:
    """Table name -> DataFrame for every extract of ``folder``."""
    files = find_extract_files(spark, folder, extensions, tables)
    return {name: read_extract(spark, path) for name, path in files.paths.items()}

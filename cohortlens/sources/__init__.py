"""Reading raw extract folders into Spark DataFrames."""

from cohortlens.sources.extracts import ExtractFiles, find_extract_files, read_extract, read_extracts

__all__ = ["ExtractFiles", "find_extract_files", "read_extract", "read_extracts"]

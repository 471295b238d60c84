"""Operators that prepare text corpora for training: mixing, de-duplication, decontamination, scans and extraction."""

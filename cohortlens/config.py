"""Settings shared by the profiling operators."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ProfileSettings:
    """Work limits and thresholds of a profiling run.

    The limits bound the number of column *pairs* a table is profiled for,
    never the number of rows: every statistic is computed over whole tables.
    """

    # Share of non-null text values that must parse for a named column to be a date.
    datetime_parse_threshold: float = 0.8
    # Identifier candidates: minimum score and how many are kept per table.
    identifier_min_score: float = 2.0
    max_identifier_candidates: int = 8
    # Categorical distributions: full listing up to this many distinct values, else top-n.
    categorical_full_max_unique: int = 100
    top_n: int = 30
    # Dependence profiles.
    max_dependency_numeric_columns: int = 16
    max_dependency_categorical_columns: int = 12
    max_dependency_levels: int = 20
    min_pairwise_n: int = 20
    max_joint_dependency_pairs: int = 8
    min_cramers_v_for_joint_profile: float = 0.05
    # Missingness structure.
    max_missingness_columns: int = 20
    max_missingness_patterns: int = 50
    # Within-patient consistency is measured for columns up to this many distinct values.
    consistency_max_unique: int = 200
    # Anomaly rules: IQR multiple for numeric extremes, year gap for isolated years.
    anomaly_iqr_multiple: float = 10.0
    anomaly_year_gap: int = 5
    # How many profile sections a run writes at the same time (concurrent Spark jobs).
    section_parallelism: int = 4

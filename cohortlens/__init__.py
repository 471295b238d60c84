"""cohortlens: Spark-native profiling of raw health-event extracts.

Given a folder of extract tables, cohortlens finds identifier and date
columns, resolves the patient key that links the tables and computes
aggregate profiles (quality, distributions, burden, intervals, chronology,
seasonality, missingness, dependence, anomalies and cross-table overlap).
A disclosure step suppresses small cells before results leave a secure
environment and a validation step checks that a written profile is
complete.  Every operator takes Spark DataFrames and returns Spark
DataFrames built from Spark's own functions.
"""

from cohortlens.config import ProfileSettings

__all__ = ["ProfileSettings", "__version__", "PROFILE_FORMAT"]

__version__ = "0.1.0"

# Format string carried by the nested metadata document and the manifest.
PROFILE_FORMAT = "cohortlens_profile_v1"

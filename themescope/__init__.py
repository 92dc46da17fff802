"""Themed-phrase analytics over free-text comments, built on Spark DataFrames.

The package selects comments, scores them with pluggable span models, admits
spans by per-theme thresholds and an exclusion list, repairs span boundaries,
suppresses overlapping near-duplicates, classifies the survivors and writes
run-partitioned tables.  Every step is a ``DataFrame -> DataFrame`` function.
"""

__version__ = "0.1.0"

"""Spark jobs for periodic indicator reports.

Wide month-per-column report files are reshaped into tidy typed metrics,
loaded into a star schema with stable surrogate keys and explicit quality
checks, and reported as each group's month-over-month change against the
mean change of its peers. Everything runs as DataFrame operators on Spark.
"""

__version__ = "0.1.0"

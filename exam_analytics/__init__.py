"""Spark-native analytics for national exam microdata.

The package turns one wide staging file of candidate records into a small
relational model (schools, exam sites, participants, answer sheets), checks
its keys and references as distributed data-quality jobs, and answers the
project's analyses: score rankings, absence counts, essay means, age-band
statistics and z-score comparisons between candidates.

Every job is a function from DataFrames to a DataFrame built only from
built-in DataFrame and Spark SQL operations, so Catalyst plans it and the
work spreads across the cluster.
"""

from exam_analytics.session import build_session, storage_root

__all__ = ["build_session", "storage_root"]

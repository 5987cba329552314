"""earworm: listening-history analytics on Spark.

Decodes landed recently-played and audio-feature responses, enriches plays with
audio features, validates and loads staged CSV batches, keeps a partitioned
play-history table, and answers questions about it (most played tracks,
sessions, streaks, cohorts, ...), in batch and as Structured Streaming jobs.

Every job is a function from DataFrames (or table paths) to a DataFrame; Spark
plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"

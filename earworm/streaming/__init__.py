"""Structured Streaming jobs over landed responses and staged files.

Sources are file streams over a landing folder (new files are new input);
progress is checkpointed. Sinks use ``foreachBatch``: each micro-batch writes
its output under its own ``batch`` partition with dynamic partition overwrite,
so a replayed epoch replaces its own output instead of adding a copy, and
anything derived from earlier output reads only partitions of earlier epochs.
"""

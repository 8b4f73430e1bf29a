"""Streaming jobs that maintain tables incrementally.

Each `keep_*` function starts its queries in a `StreamJob`. A companion query function taking
`(spark, data_dir)` replays a data directory's tables through it to completion and returns the result.
Results don't depend on micro-batch boundaries, and a restarted job resumes from its checkpoint.
"""

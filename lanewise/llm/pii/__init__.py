"""PII detection and redaction using only Spark SQL functions.

High-recall regexes generate overlapping spans (`candidates`). Gradient-boosted trees (`boosting`) score each on
its format and context (`features`), and calibrated thresholds (`detector`) select what to redact (`redaction`).
The pipeline is a single per-row expression, so documents are never shuffled or serialized to Python.
"""

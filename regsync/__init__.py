"""Spark jobs for a multiple-sclerosis research registry.

The package flattens normalised registry tables into four feeds (patients,
visits, relapses, treatments), checks and cleans them, and upserts them into
keyed targets with a per-record audit trail, in batch or as files arrive.

Layout:

- ``sources``: declared table schemas, readers, CSV dialects and snapshots.
- ``functions``: Column expressions (text rendering, lenient numbers, partial
  dates, JSON bodies).
- ``operators``: reusable DataFrame operators (gap-free numbering, keyed
  upsert, audit logs, skew-safe ordered windows, binned range joins,
  connected components, a REST sink).
- ``plans``: the jobs themselves, each a function of ``(spark, root)`` that
  returns a DataFrame.
- ``streaming``: Structured Streaming jobs with restartable checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

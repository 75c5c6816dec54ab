"""termsync: keep transcript withdrawal comments in step with versioned withdrawals, on Spark.

The library is a set of DataFrame -> DataFrame operators (``termsync.operators``),
scalar column expressions (``termsync.functions``), table readers and a versioned
publisher (``termsync.sources``), the composed sync job and its reports
(``termsync.plans``) and Structured Streaming variants (``termsync.streaming``).
``termsync.queries`` exposes every job as a function of ``(spark, root)`` where
``root`` is a folder holding the input tables as Parquet.
"""

from termsync.plans.config import SyncConfig

__all__ = ["SyncConfig"]

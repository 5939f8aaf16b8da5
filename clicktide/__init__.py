"""clicktide: clickstream and user-behaviour analytics on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions (``operators``,
``functions``), readers for the raw inputs (``sources``), named analytics jobs
built from them (``plans``) and their continuous counterparts on Structured
Streaming (``streaming``).  Every job is declared with the DataFrame API so
Catalyst can prune columns, push filters into the parquet scan and plan
partial aggregation; Python runs on executors only where a job needs
user-supplied code or per-key state.
"""

__version__ = "0.1.0"

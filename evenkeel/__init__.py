"""evenkeel: skew-safe batch, incremental and streaming analytics on Spark DataFrames.

Every operator takes DataFrames and returns a lazy DataFrame. A skew mitigation
(salting, hot-key isolation, slice-and-offset windows, size-routed joins) may change
the physical plan, never the answer: each mitigated operator returns exactly what
its plain form returns.

Subpackages:

* ``functions`` - column expressions: strict date parsing, text cleaning, money, salts.
* ``sources``   - explicit landing schemas, external tables, Parquet round trips.
* ``operators`` - reusable DataFrame operators: profiling, salting, two-phase
  aggregation, joins, windows, layout, approximate sketches.
* ``plans``     - the retail jobs built from those operators, one function per job.
* ``streaming`` - Structured Streaming jobs over landed Parquet files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

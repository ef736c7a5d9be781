"""kestrel: batch and streaming analytics jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``kestrel.sources``   - table readers with declared schemas, text-file scans and report sinks
* ``kestrel.functions`` - column expressions (tokenising, normalising, unit conversion, money)
* ``kestrel.operators`` - reusable DataFrame operators (keyed aggregates, lookups, top-k,
  quarantine splits, graph traversal and iterative graph algorithms)
* ``kestrel.plans``     - the end-to-end queries, one function per report
* ``kestrel.streaming`` - Structured Streaming versions of the incremental reports
* ``kestrel.jobs``      - command-line entry points that read tables and write results
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

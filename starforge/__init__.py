"""starforge: dimensional-modelling operators and a rental star warehouse on Spark.

The library turns normalized operational extracts (customers, films, stores,
rentals, payments and their lookups) into a star schema of five dimensions and
two facts, and ships the reports, checks and incremental jobs that run over it.

Subpackages:

* ``sources``   -- declared extract schemas, typed reads, staging, JDBC, publishing.
* ``functions`` -- column expressions (cleaning, decoding, date keys, durations).
* ``operators`` -- DataFrame operators: joins, key lookups, dense keys, checks,
  version collapsing and merges.
* ``plans``     -- the warehouse builders, the full refresh and the reports.
* ``streaming`` -- Structured Streaming jobs over the change extracts.
"""

__all__ = ["session"]

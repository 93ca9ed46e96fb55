"""meterline: Spark jobs for daily market prices and taxi-trip records.

The package loads raw price bars and monthly trip files, cleans, keys and
de-duplicates them, checks them against data-quality rules, answers reporting
questions with joins, aggregates and rankings, and writes the results to
files, catalog tables or JDBC databases.  Everything is expressed with the
DataFrame and SQL APIs so that Catalyst plans the work and it runs unchanged
from a laptop to a large cluster.

Layout:

* ``functions``  - ``Column -> Column`` helpers (casts, keys, decoders).
* ``sources``    - readers for CSV, Parquet, JSON records and catalog tables.
* ``sinks``      - writers for files, catalog tables and JDBC databases.
* ``operators``  - reusable table operations (de-duplication, joins, checks,
  graph ranking, model fitting).
* ``plans``      - the end-to-end jobs and reporting queries.
* ``streaming``  - incremental loads and streaming reports.
"""

__version__ = "0.1.0"

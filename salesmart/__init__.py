"""salesmart: turn raw sales feeds into a queryable star schema on Spark.

The package is organised by role:

* ``functions`` - column expressions (cleaning, casts, hash keys, calendar parts);
* ``operators`` - DataFrame-to-DataFrame building blocks (latest version per key,
  type-2 history, point-in-time join, lookups, profiling, graph components);
* ``sources`` - file listing and landing, CSV/JSON scans with lineage, the table lake;
* ``plans`` - the sales model: feed specs, bronze/silver/gold builders, the refresh,
  incremental merges and reports;
* ``streaming`` - Structured Streaming versions of the order jobs.

Importing a module never starts Spark or touches storage.
"""

__version__ = "0.1.0"

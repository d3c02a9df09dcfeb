"""callgrid: contact-centre and collections analytics on Spark DataFrames.

Every operator is a plain function from DataFrames to a DataFrame. The
packages are:

* ``functions``  - column expressions (local half-hour slots, date parsing,
  safe numeric reading, labels);
* ``sources``    - table, delimited-file and file-manifest readers;
* ``sinks``      - schema-conforming, staged and partition-replacing writers;
* ``operators``  - reusable relational building blocks (effective-dated joins,
  latest row per key, session segments, account rules, profiling, checks);
* ``stats``      - grouped statistical tests whose aggregation runs on Spark;
* ``plans``      - the composed jobs (dialer outputs, rosters, monthly history);
* ``streaming``  - the half-hour rollup as an incremental Structured Streaming job.
"""

__version__ = "0.1.0"

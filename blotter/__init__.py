"""blotter: cleaning and analysis of police incident reports on Apache Spark.

Every operation is a lazy DataFrame-to-DataFrame function built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
scan and plan partial aggregation.  The sub-packages are:

* ``sources``   -- reading the incident export (Parquet or CSV) and writing
  CSV folders, named tables and partitioned stores;
* ``functions`` -- column expressions (token split, 12-hour clock, NaN text,
  sanitizing, percentages, strict date parsing);
* ``operators`` -- reusable DataFrame operators (cleaning, counting, mode,
  top-k, data-quality checks, spatial grids, range counting, sketches);
* ``plans``     -- the jobs and reports, each a function of a session and
  the folder holding the tables;
* ``streaming`` -- incremental versions of the hour count and robbery alerts;
* ``settings``  -- Spark settings sized to the input for cluster runs;
* ``cli``       -- the command line that runs one batch job per invocation.
"""

__version__ = "0.1.0"

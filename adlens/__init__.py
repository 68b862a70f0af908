"""adlens: mobile advertising log analytics and audience profiling on Spark.

Subpackages:

* ``sources``: reading raw and stored inputs, and writing results;
* ``functions``: Column expressions (text tests, number parsing, KPIs, IDs, geohash);
* ``operators``: DataFrame-to-DataFrame transformations (reports, tags, profiles, graph, geo);
* ``plans``: end-to-end jobs over a folder of stored tables;
* ``streaming``: the running location report over a stream of log files.
"""

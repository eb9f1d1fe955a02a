"""threadlens: discussion-forum analytics on Apache Spark.

The library turns landed forum feeds (posts and comments, fetched again and
again) and the raw run tables loaded from daily snapshots into cleaned,
keyed staging views and fact tables, scores text sentiment against a lexicon
table with native Spark expressions, and answers reporting questions on top
of those tables.  Every function builds a lazy DataFrame plan; only the
functions in ``sources`` and ``plans`` touch storage.

Layout:

* ``functions``  column expressions (text cleaning, keys, time, labels)
* ``sources``    fixed schemas, table readers and CSV / Parquet sinks
* ``operators``  DataFrame -> DataFrame transforms (staging, facts,
  sentiment, feed state, activity, threads, quality, reports, estimates)
* ``plans``      whole jobs of the form ``job(spark, tables_dir, ...)``
* ``streaming``  Structured Streaming jobs over landed feed files
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

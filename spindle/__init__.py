"""spindle: everyday data-science jobs expressed as Spark DataFrame plans.

The package is organised by layer:

- ``sources``   readers and writers (Parquet tables with declared schemas, CSV,
                JSON, text, JDBC, stored HTML pages) and sinks.
- ``functions`` ``Column`` helpers (seeded hashing, haversine, text clean-up,
                lenient parsing) that stay inside whole-stage code generation.
- ``operators`` reusable ``DataFrame -> DataFrame`` operators: aggregates,
                windows, as-of joins, sampling, itemsets, graph algorithms and
                statistical tests.
- ``models``    thin compositions of ``pyspark.ml`` estimators for training,
                tuning and evaluation.
- ``plans``     the domain jobs (ratings, posts, scanners, games, trips, load,
                follower graph, expression, orders, vectors, pages), each a
                function of ``(spark, data_dir)`` returning a ``DataFrame``.
- ``streaming`` the message-stream capture job on Structured Streaming.
"""

__version__ = "0.1.0"

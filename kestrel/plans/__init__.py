"""End-to-end queries. Each module holds pure ``DataFrame -> DataFrame`` functions, a
``run_<query>(spark, base_dir)`` loader that reads the tables it needs from ``base_dir``,
and, where plain SQL can state the result, a ``*_SQL`` constant used to test the query."""

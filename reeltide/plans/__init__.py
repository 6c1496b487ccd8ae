"""Named queries over a data directory, each a function of `(spark, data_dir)`.

Queries only wire the directory's tables to operators, models and jobs; any writes go to scratch
storage. If a query can be expressed in SQL, an adjacent `NAME.sql` holds the DuckDB equivalent,
and the tests compare their results. In SQL, `$NAME` refers to the shared subquery `views/NAME.sql`.
"""

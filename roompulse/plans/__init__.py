"""Named queries over an archive folder.

Each query is a function that takes `(spark, folder)` and returns a DataFrame. Queries that wrap a
job run it in a fresh scratch folder and return its stored output. Where a result can be expressed
in SQL, a `..._SQL` constant next to the query provides a simple reference implementation in
DuckDB's dialect; the tests compare the query's output against it.
"""

"""End-to-end jobs. Each is a function that takes a Spark session and the directory of input tables.

Jobs that write output also take a `Warehouse`, and default to a scratch warehouse. Each job module
has a companion `*_sql` module that computes the same results in DuckDB SQL, as a reference for tests.
"""

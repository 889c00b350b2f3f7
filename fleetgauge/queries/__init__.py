"""Built-in queries. Each takes a SparkSession and the data directory and returns a DataFrame.

Where a query can be expressed in plain SQL, an accompanying ``NAME_SQL`` constant provides a DuckDB
reference implementation that is not meant to scale. The tests validate each query against it.
"""

"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Each module has a matching `<module>_sql` with equivalent DuckDB SQL. The tests compare the
results of the two.
"""

"""Ready-made queries. Each takes a session and the folder that holds the input tables.

Queries that store something do so in a fresh warehouse under the shared scratch folder. The
``*_sql`` modules state the same results in DuckDB SQL; the tests compare the two.
"""

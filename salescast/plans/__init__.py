"""The batch jobs and reports.

Each takes a session and an input folder and returns its result as a DataFrame. Those that also
store something take an output folder; without one they write to scratch space.

A module ``NAME_sql`` restates the results of module ``NAME`` in DuckDB's SQL, wherever SQL can. The
jobs never run it: it is a second opinion that the tests compare them with.
"""

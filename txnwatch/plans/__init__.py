"""Predefined queries: functions that take a session and a data directory and return a DataFrame.

The data directory is never modified. A query that runs a job writes to a new `Sandbox` and returns
the job's stored output. Where a query has a plain SQL equivalent, it lives in `sql/` under the
query's name, and the tests check that both produce the same result.
"""

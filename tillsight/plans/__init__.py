"""Batch jobs. Each takes a session and a source, stores what it produces and returns its main result.

A job that stores tables also takes a ``warehouse`` folder. The ``*_sql`` module beside each job module states
the same results in plain DuckDB SQL, which the tests hold the jobs to.
"""

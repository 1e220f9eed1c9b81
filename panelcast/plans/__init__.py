"""The batch jobs.

A job is a function of a session and a data folder that returns its main table. Jobs that store
tables also take an ``output_dir``. Beside each module of jobs, a ``_sql`` module states their
results in DuckDB SQL, as a specification that the tests hold them to.
"""

"""Runnable jobs. Most take a session and a data folder and return their result.

A job that publishes something takes an ``output`` path, and one that maintains tables takes a
``store`` folder. Left out, either defaults to scratch space that lasts for the application.

The ``*_sql`` modules state the exact jobs a second time, in plain DuckDB SQL, for the tests.
"""

"""Runnable jobs: each binds operators to the tables of a data folder."""

"""Batch analyses and jobs, with one package per domain.

An analysis takes DataFrames and returns a DataFrame. A job also takes an output directory, writes
its results there and returns its main table. Input parameters are named after their source tables.
Each package's `queries` module runs its analyses and jobs against a data directory.
"""

"""Reusable DataFrame -> DataFrame operators.

None of them knows the catalogue: they take column names and return lazy
DataFrames, never collecting data on the driver.
"""

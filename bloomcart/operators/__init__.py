"""Operators: functions from DataFrames to DataFrames, one per shop capability."""

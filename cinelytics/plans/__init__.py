"""Batch jobs and reports. Each report is a function of DataFrames."""

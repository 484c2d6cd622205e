"""Generic DataFrame operators for time series and event tables, with no flare-specific logic.

Column names that start with an underscore are reserved for intermediate results.
"""

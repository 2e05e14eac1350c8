"""Profiling, correlation, normality, distribution, neighbour and preparation operators on DataFrames."""

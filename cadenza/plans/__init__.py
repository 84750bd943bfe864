"""Reports over the sales star, one function per report.

Each function takes a :class:`cadenza.sources.Star` (or DataFrames) plus the
report's parameters and returns a lazy DataFrame.  Modules holding a report
with a fixed answer also hold DuckDB SQL computing the same rows, used by
the tests as an independent check.
"""

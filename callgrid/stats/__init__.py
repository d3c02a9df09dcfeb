"""Grouped statistical tests.

The heavy part (moments per group or cell, ranks, medians) is a Spark
aggregate; only the closing formulas and p-values run as vectorised UDFs on
the aggregated rows, which number one per group, cell or pair.
"""

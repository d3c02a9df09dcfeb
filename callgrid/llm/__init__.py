"""Preparation of text corpora for training language models.

Operators take and return DataFrames. Those that need per-document code run it
in Arrow batches inside Spark tasks; everything that relates documents to each
other (grouping, joining, numbering) is a Spark shuffle.
"""

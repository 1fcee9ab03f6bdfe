"""Text corpus preparation for training language models: cleaning, deduplication, scoring, packing.

Operators take DataFrames with a text column and return DataFrames; ``jobs`` applies each to
a folder's tables. Nothing else in the library depends on this subpackage.
"""

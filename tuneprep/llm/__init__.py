"""Operators that turn a raw text corpus into training data: extract, filter, deduplicate, score, pack and shard.

``plans`` applies each operator to the tables in a data folder. Nothing else in the library depends on this package.
"""

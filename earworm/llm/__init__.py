"""Preparing training data for language models from large document tables.

Sharding, packing, quality rules, line, passage, near-duplicate and embedding
dedup, URL filters, token files and source mixing. Nothing outside this
subpackage imports it.
"""

"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames: toxicity and language filters, near-copy
detection for texts and vectors, benchmark decontamination, packing, token files, sharding,
corpus-difference scoring and URL rules. ``queries`` applies them to a folder of tables.
"""

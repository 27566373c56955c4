"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents: quality rules, repeated-passage
removal, near-duplicate search, language identification, sequence packing, personal data,
quality and toxicity scores, sharding and benchmark decontamination.
"""

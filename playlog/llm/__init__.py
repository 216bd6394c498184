"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents: secret scans,
benchmark decontamination, near-duplicate and repeated-passage removal,
nearest neighbours, licence scans, source mixing, token files and quality
scores. ``jobs`` applies them to the tables of a data folder.
"""

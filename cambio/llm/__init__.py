"""Preparation of training text at scale.

Quality scoring, exact and near-duplicate removal, source mixing, packing,
licence, secret and personal-data scans, main-text extraction and exact vector
search. Every operator takes DataFrames and returns DataFrames; nothing else in
the library depends on this subpackage.
"""

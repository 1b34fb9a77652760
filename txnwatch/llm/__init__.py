"""Prepare text corpora for language-model training.

The operators take DataFrames of documents (`doc_id`, `text` and, for mixing, `source`) or of
embeddings (`vec_id`, `embedding`). Nothing else in the library depends on this package.
"""

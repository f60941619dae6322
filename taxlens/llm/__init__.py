"""Preparation of text corpora for training language models.

One module per operation. Each has a function on DataFrames with real outputs
(texts, spans, batches) and a `*_report` function that reads the corpus tables
of a folder and returns one compact row per document, vector or conversation.
"""

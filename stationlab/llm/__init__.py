"""Preparation of text corpora for language-model training: quality, extraction, duplicates, packing, token files.

Every operator takes and returns DataFrames. Text is scanned in Arrow batches by numpy kernels
(``textscan``), everything that crosses documents is a Spark join or aggregation.
"""

"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames.  Functions that run
inside tasks work on Arrow batches, in blocks of bounded size.
"""

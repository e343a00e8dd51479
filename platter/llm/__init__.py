"""Preparing documents for language-model training: filtering, deduplication, scanning and mixing.

Operators take DataFrames and column names and keep their own general results; each module also
holds the job that applies its operator to the ``documents`` (or ``pages``) table of a folder.
"""

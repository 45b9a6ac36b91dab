"""Text operators: vocabularies, word features, word lists, and word vector training and queries.

A corpus is a table of ``(sentence_id, words)`` rows with unique ids.
"""

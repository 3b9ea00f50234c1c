"""Preparing a text corpus for language-model training.

Each module holds one operator over a table of documents: near and exact
duplicates, source mixing, packing, token counts, quality rules, language
labels, personal data, secrets, repeated passages, ranked search, benchmark
passages and phrases.  ``queries`` applies them to a folder of tables.
"""

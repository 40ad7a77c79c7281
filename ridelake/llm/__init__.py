"""Preparing text corpora for language models: page text, language, personal
data, licences, line and document duplicates, benchmark overlap, quality and
tokens.  ``jobs`` binds each operator to the tables below a root folder."""

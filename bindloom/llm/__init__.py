"""Preparing text corpora for language models: cleaning, deduplicating, scanning, mixing, encoding.

Operators resolve their input by column name (``doc_id``, ``text``, ``source``) and ignore all other
columns. Added columns overwrite input columns of the same name. The rest of the library does not
depend on this package.
"""

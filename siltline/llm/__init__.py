"""Operators that prepare text and embeddings for training language models.

All operators read texts and tables in full. An output column replaces any input column with the same name, and
unrelated input columns do not affect it. Empty input produces empty output. The rest of the library does not
depend on this package.
"""

"""Operators that prepare text corpora for training language models.

Their Python functions run on executors, which therefore need this package and its
libraries (numpy, pyarrow, xxhash, regex, zstandard, tokenizers) importable, for
instance through ``spark-submit --py-files``.
"""

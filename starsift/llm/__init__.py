"""Corpus preparation for language model training: filtering, deduplication, scoring, tokenisation and packing.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and share these conventions:

- Other columns pass through regardless of name, unless an output column of the same name overwrites them.
- A word is a run of characters other than ASCII whitespace.
- One document is *earlier* than another if its ``doc_id`` is smaller. Null ids sort last, and ties are broken by a
  hash of the text.
- Rows with the same ``doc_id`` and ``text`` are treated as one document, not as duplicates of each other.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare a text corpus for language-model training.

Every operator takes a DataFrame of documents with a 64-bit ``doc_id`` and a ``text`` column. All
operators follow these conventions and document any additional edge cases in their docstrings:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* A word is a sequence of characters other than space and U+0009 to U+000D.
* Functions named ``with_...`` preserve all input rows, including duplicates, and all columns.
  An existing column is replaced only if an added column has the same name.
* Empty input produces an empty result with the same output schema.

Nothing outside this package depends on it.
"""

from pyspark import cloudpickle

import fleetlife

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(fleetlife)

"""Prepare a text corpus for language-model training: filter, deduplicate, mix and pack it.

Most operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; the
rest take embeddings or conversation turns. Task code is pickled by value, so executors need numpy
and pyarrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

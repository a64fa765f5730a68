"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents ``(doc_id, text, ...)``:
duplicate removal by bytes, words, lines and similarity, benchmark
decontamination, personal-data detection, licence detection, quality
classification, tokenisation, and exact nearest-vector search.  ``queries`` binds
them to a folder of tables.

Python functions of this package travel to the executors with the task, so the
executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

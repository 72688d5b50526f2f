"""Prepare text corpora for training language models: filter, deduplicate, scrub, encode and pack.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- null text is treated as empty, and long text is never truncated;
- duplicate rows and rows with a null or duplicate ``doc_id`` are treated as ordinary documents;
- empty input produces an empty result with the usual schema;
- extra columns are passed through or ignored, and are overwritten by same-named output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

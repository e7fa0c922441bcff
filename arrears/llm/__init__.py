"""Operators that turn a web crawl into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator says otherwise:

* null text is treated as empty, and text is never truncated, regardless of length;
* every input row gets a result, so duplicate rows get identical results and empty input gives empty output;
* other columns are passed through, but an output column replaces an input column with the same name.

Each task holds one Arrow batch in memory, plus working arrays for about a megabyte of text, or for one
document if that is larger. Intermediate tables are written to the directory set by ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

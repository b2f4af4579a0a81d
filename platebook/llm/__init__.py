"""Text corpus preparation for language model training: filtering, deduplication, scoring and mixing.

A corpus is a DataFrame with a string ``text`` and, where documents are compared, an integer ``doc_id``.
Other columns are passed through, unless an output column of the same name overwrites them. Most
operators scan their input more than once, so pass them a materialized table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

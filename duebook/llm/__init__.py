"""Operators that turn a table of documents into training data for language models.

All operators follow these conventions, plus any listed in their own docstrings:

- Only the documented columns are read. Other columns are ignored, regardless of name.
- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Duplicate input rows produce duplicate results, and empty input produces empty output.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed. Task code must not
# reference the rest of the library or cached functions, which are still pickled by reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

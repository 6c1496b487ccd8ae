"""Text preprocessing for LLM training: cleaning, deduplication, scoring and tokenization.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- Null text is treated as an empty string, and long text is never truncated.
- Report operators return one row per input row, with only the id and their own output columns.
  Filter operators preserve the input schema. Extra input columns therefore never cause name
  collisions.
- Rows with the same id and text are duplicates and get the same result. Ids may be null or
  non-unique. Where order matters, rows are sorted by id ascending with nulls last, using a hash of
  the text as the tie-breaker.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

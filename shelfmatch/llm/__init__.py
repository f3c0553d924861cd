"""Operators that prepare a text corpus for training language models.

They accept any DataFrame with ``doc_id`` and ``text`` columns, and follow these conventions:

- Reports have one row per input row, so duplicate rows and IDs are preserved.
- Null text is treated as empty. Null IDs are preserved and sort last.
- Other columns are ignored by reports and passed through by filters, regardless of their names.
- Empty input produces an empty result. Texts are never truncated.

Task code is pickled by value, so it does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

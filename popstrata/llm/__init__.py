"""Operators that turn web pages and raw documents into training data for language models.

Documents have the columns ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``.
Unless documented otherwise, all operators handle edge cases the same way:

* Null text is treated as an empty string, and long text is never truncated.
* IDs are not treated as keys. They may be null or duplicated; each row still gets its own result.
* Empty input produces an empty result with the usual schema.
* Extra columns are never read, regardless of name. Filters and text transforms pass them through.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

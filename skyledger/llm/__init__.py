"""Operators that prepare a text corpus for training language models.

A document is a row with a `doc_id` and a `text`. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Ids may be null or duplicated. Rows with the same id and text are duplicates of one document.
- An operator that adds columns overwrites existing columns of the same name and passes all others through.
- Empty input produces an empty result with the usual schema.
"""

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

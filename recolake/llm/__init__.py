"""Clean, deduplicate and tokenize a text corpus for language model training.

Each operator takes a DataFrame with ``doc_id`` and ``text``, and returns all input rows and columns
with result columns added. All operators follow these rules:

- Null text is treated as empty, and texts are never truncated.
- A document is identified by its ``doc_id`` and text. Duplicate rows all get the same result.
- A null ``doc_id`` is a valid id and sorts first.
- A result column overwrites an input column of the same name. Other columns pass through unchanged.
- Empty input produces empty output.

Two operators document their own exceptions: source mixing treats each duplicate row independently,
and spelling variants are returned as one row per word.
"""

from recolake.session import pickle_module_by_value

pickle_module_by_value(__name__)

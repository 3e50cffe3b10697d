"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and a
string ``text`` column, and follows these conventions:

- Null text is treated as empty, and empty input produces empty output.
- Texts are never split or truncated. Each is processed within a single task, using up to 100 bytes
  of memory per byte of text.
- Every input row produces an output row. Rows with the same id and text are treated as one
  document and get the same result.
- Where order matters, documents are ordered by ascending id, nulls last. Different texts with the
  same id are separate documents, ordered by a hash of the text.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""

from larder.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

"""Operators that turn a document corpus into training data for language models.

Each takes a DataFrame with a ``text`` column, usually alongside ``doc_id``, and follows these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Every input row is a separate document, even if it duplicates another row or has a null id.
- Only the columns listed in ``keep`` are passed through. Other columns are ignored regardless of
  name, and an output column replaces a passthrough column with the same name.
- Empty input produces an empty result with the usual schema.
"""

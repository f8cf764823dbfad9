"""Text corpus preprocessing for language model training.

The operators read ``doc_id`` and ``text``, and some also read ``source``. They share these rules:

- Null text is treated as an empty string.
- ``doc_id`` may be null or non-unique. Rows with the same id and text are duplicates of one
  document; rows with the same id but different text are distinct documents.
- Other columns never affect the result. Operators that return them pass them through unchanged,
  except that a result column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

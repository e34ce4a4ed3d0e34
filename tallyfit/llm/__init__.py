"""Operators that turn a raw text corpus into training data for language models.

Nothing outside this subpackage depends on it. Two conventions apply throughout:

- A ``with_...`` operator works row by row. It preserves all input rows and columns and adds its own columns,
  overwriting any with the same name.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD. Ids are integers.
"""

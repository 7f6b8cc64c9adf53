"""Operators that prepare a text corpus for training a language model.

Unless otherwise documented, inputs have a long ``doc_id`` and a string ``text`` column. Each row
is a separate document, even if its id is null or duplicated. Null text is treated as empty, and
text is read without truncation. Operators that add columns overwrite existing columns of the same
name; operators that return a new table ignore unused columns. Empty input produces empty output.

Nothing else in the library depends on this package.
"""

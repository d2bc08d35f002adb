"""Text preprocessing for language model training: archives, deduplication, filtering, tokenisation and sharding.

Operators take document DataFrames with `doc_id` and `text` columns. Unless documented otherwise:

- Null text is treated as an empty string. Long texts are never truncated.
- `doc_id` may be null or duplicated. Documents are ordered by `doc_id` (nulls last), with ties broken
  by a hash of the text. Rows with the same id and text get the same result.
- Other columns may have any name and contain nulls. When an operator returns its input columns, an added
  column overwrites any input column of the same name, and the rest pass through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

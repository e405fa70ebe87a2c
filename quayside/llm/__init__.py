"""Operators that turn ingested text into training data for language models.

A documents table has `doc_id bigint` and `text string` columns. Some operators also need `lang`
and `source`. Unless an operator states otherwise:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null language or source forms its own group.
- Rows that share a doc_id are duplicates of one document. Each receives that document's result.
- Rows with a null doc_id get metrics as usual, but are never compared with other rows, modified or
  removed.
- Extra columns are ignored regardless of name, and passed through when documents are returned.
- Empty input produces an empty result.

Intermediate results are written under `spark.checkpoint.dir`, so they survive executor loss.
"""

"""Operators that turn a crawled corpus into training data for language models.

A document is a row with an integer `doc_id` and a string `text`. All operators follow these conventions:

- An operator returns its input rows with result columns added. An input column with the same name as a result
  column is overwritten; all other columns pass through, regardless of name. Empty input produces empty output.
- Null text is treated as an empty string. Text is never truncated.
- Rows with the same id and text count as one document, and each row receives its result. Different texts sharing an
  id are separate documents, distinguished and ordered by a 64-bit hash. Null ids sort last.
"""

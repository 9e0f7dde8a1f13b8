"""Prepare a text corpus for training: extract, clean, score, deduplicate, decontaminate and mix it.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns; pages have
``page_id``, ``url`` and ``html``. Unless an operator documents otherwise:

- Null text is treated as empty, and null IDs are passed through like any other value.
- Each input row produces its own result, so duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Extra columns are preserved, but are overwritten if they share a name with an output column.
- Texts are loaded in full. Task memory scales with the longest text, not with the table size.
- Randomness comes from hashing a seed with the row, so task retries are deterministic.
"""

"""Text preprocessing for LLM training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame with ``doc_id`` and ``text`` and, unless they write files, return it
with additional columns. They all handle edge cases the same way:

- Each input row yields one output row, including duplicates and null or non-unique ``doc_id``.
- Null text is treated as empty. Text is never truncated.
- Other columns pass through, nulls included, unless an output column of the same name replaces one.
- Empty input produces an empty result with the usual schema.
"""

"""Text preprocessing for language model training: filtering, deduplication, scoring, search and packing.

Operators take a DataFrame of documents with `doc_id` and `text` columns and handle edge cases consistently:

- Rows with a null ID are dropped. Duplicate IDs are resolved by keeping the row whose text sorts last.
- Null text is treated as empty, and text is never truncated. Invalid UTF-8 bytes are treated as U+FFFD.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names.

`buyerpulse.llm.jobs` applies each operator to a data directory. Nothing else in the library depends on this package.
"""

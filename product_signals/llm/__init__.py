"""Prepare a text corpus for training language models: scan, filter, deduplicate, mix, tokenize and pack it.

Conversation repair operates on chat turns. All other operators take ``doc_id`` and ``text`` columns and follow these
conventions:

- Null text is treated as an empty string, and text is never truncated.
- IDs need not be unique. A null ID is treated as a regular value and sorts first.
- Empty input produces an empty result with the usual schema.
- Reports ignore extra columns. Filters pass them through unchanged, regardless of their names.

Nothing else in the library imports this package.
"""

"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization.

The text operators share these conventions:

- They take rows with ``doc_id`` and ``text``, and return the same rows with columns added. An added
  column overwrites any input column of the same name; all other columns pass through.
- Each row is one document, even if its id is null or duplicated. Null text is treated as empty.
- A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
  and carriage return.
- Empty input produces an empty DataFrame with the usual output schema.
"""

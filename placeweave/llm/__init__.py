"""Prepare text corpora for LLM training: filtering, deduplication, pseudonymization, tokenization and sharding.

Conventions shared by all operators in this package:

- A *word* is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Each row is a separate record, even if its id is null or duplicated. Records are ordered by id, nulls last.
- Unused columns pass through regardless of their names, except that an output column replaces an input column with
  the same name.
- Empty input produces an empty result with the usual schema.
"""

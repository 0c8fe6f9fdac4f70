"""Prepare a text corpus for training a language model: extract, filter, deduplicate, redact, mix, pack and shard.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- *Words* are delimited by ASCII whitespace, and null text is treated as empty.
- Ids may be null or duplicated. Where order matters, null ids sort last.
- Operators that pass through input columns overwrite any with the same name as an added column.
  Other input columns never conflict with the operator, regardless of their names.
- Empty input produces an empty table with the usual output schema.
"""

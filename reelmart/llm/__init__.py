"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Unless an operator documents otherwise:

- A *word* is a run of characters other than ASCII whitespace. Positions are zero-based, and end offsets are exclusive.
- Null text is treated as an empty string, and very long text is processed without truncation.
- An empty input produces an empty result.
- Operators that add a column overwrite any existing column of that name and preserve all others. Operators with
  their own output schema ignore extra input columns, regardless of their names.
"""

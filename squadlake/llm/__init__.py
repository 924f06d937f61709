"""Operators that prepare a text corpus for training language models.

All operators follow these conventions and document their own additional edge cases:

- Null text is treated as an empty string, and empty input produces an empty result.
- Functions named ``with_...`` add columns and preserve every input row, including duplicates.
  An input column with the same name as an added column is replaced; all others are unchanged.
- Texts are read in full. Task memory is bounded by a parameter or by the longest text.
- Data that is read twice is checkpointed to ``spark.checkpoint.dir`` to tolerate executor loss.

Nothing else in the library imports this package.
"""

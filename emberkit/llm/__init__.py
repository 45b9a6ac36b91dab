"""LLM training data preparation: filtering, deduplication, mixing, packing and archiving.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as empty. Texts of any length are processed in full.
* A null ``doc_id`` is preserved and sorts last.
* Duplicate input rows each produce an output row.
* Columns that an operator does not reference are ignored, regardless of name.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""

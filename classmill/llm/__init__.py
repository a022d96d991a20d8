"""Text preprocessing for language models: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents and the names of its ``key`` and ``text`` columns. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- reports have one row per input row, with the key as ``doc_id``, which may be null or duplicated;
- filters preserve the input schema, and extra columns never affect results, regardless of name;
- empty input produces an empty result with the usual schema.
"""

"""Training data preparation for language models: filtering, deduplication, tokenization, formatting and packing.

No other part of the library depends on this package. It requires the ``llm`` extra: tokenizers, regex, xxhash and
pyahocorasick.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD;
- each row is a separate document, even if it is a duplicate or its ``doc_id`` is null or not unique;
- texts are processed in full and never truncated;
- empty input produces an empty result with the usual schema;
- extra columns, regardless of name, are ignored by operators that compute document metrics, and are passed through
  unchanged by operators that filter or transform documents.
"""

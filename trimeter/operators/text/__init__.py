"""Word counts and corpus statistics.

Every operator takes a DataFrame with one document per row in the ``text`` column; per-document operators
also need a unique ``doc_id``. ``split`` is the tokenizer and defaults to ``functions.text.words``.
"""

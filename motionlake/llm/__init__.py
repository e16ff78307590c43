"""Prepare a text corpus for training language models: count, filter, deduplicate and mix it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless its
docstring says otherwise, each handles edge cases in the same way:

- Rows with a null ``doc_id`` are dropped. A null text is treated as an empty string.
- Rows that share a ``doc_id`` are copies of one document. They never count as duplicates of each
  other, and each gets that document's result.
- If such rows differ, counting, filtering, search and line removal handle each text independently.
  Substring dedup, suffix-array dedup, the Jaccard join and mixing need one text per document, and
  use the one that sorts last.
- Ties are broken by the smallest ``doc_id``.
- Texts are never truncated. An empty input produces an empty result.
- Only the named columns are read, so other columns may have any name.
"""

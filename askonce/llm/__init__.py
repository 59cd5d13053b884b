"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* Other columns are ignored or passed through unchanged, regardless of their names.
* Operators that compare documents identify them by id. Rows are deduplicated by id (see
  :func:`askonce.llm.corpus.deduplicate_by_id`), and rows with a null id are never compared.
"""

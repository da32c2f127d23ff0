"""Training data preparation for language models: filtering, deduplication, mixing and packing.

The operators take a DataFrame of *documents* with an integer ``doc_id`` and a string ``text``.
Unless an operator documents otherwise:

* Null text is treated as an empty string, and there is no length limit.
* Rows with the same ``doc_id`` and ``text`` count as one document, and each row gets its result.
* A null ``doc_id`` is preserved, but never takes precedence over a non-null one.
* Other columns are ignored or passed through. Output columns overwrite those with the same name.
* An empty DataFrame produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

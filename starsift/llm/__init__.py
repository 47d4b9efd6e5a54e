"""Text corpus preprocessing for language model training.

* Cleaning: ``html_extraction``, ``quality``, ``url_filter``, ``pii`` and ``decontamination``.
* Deduplication: ``line_dedup`` and ``simhash``.
* Scoring and tokenization: ``katz``, ``collocations``, ``token_counts`` and ``bpe``.
* Output: ``sharding``, and ``merkle`` with ``manifest_audit``.
* ``plans``: predefined queries that run each of these over a directory of tables.

Documents are rows with an integer ``doc_id`` and a string ``text``. Both columns are nullable and
may contain duplicates. Unless documented otherwise, an operator returns one row per input row,
treats null text as an empty string, processes texts of any length without truncation, and returns
no rows for empty input. Other columns pass through, but are overwritten by output columns of the
same name. Operators that only filter rows or modify text return exactly the input columns.
"""

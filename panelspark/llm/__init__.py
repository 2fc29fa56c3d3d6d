"""Operators that turn raw text and web pages into training data for language models.

Inputs have either ``doc_id`` and ``text`` columns, or ``page_id``, ``url`` and ``html`` columns.
Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* each row is evaluated on its own text, even if its id is null or duplicated;
* empty input produces an empty result with the usual schema;
* reports ignore extra columns and filters pass them through unchanged, regardless of their names.

Nothing else in the library depends on this package.
"""

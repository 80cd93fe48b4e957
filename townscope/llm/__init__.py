"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless noted otherwise:

- null text is treated as empty, and empty input produces an empty result;
- other columns are passed through, but an output column overwrites any with the same name;
- rows with the same id and text are treated as one document, and each row receives its result;
- results do not depend on row order or partitioning.

Nothing else in the library imports this package.
"""

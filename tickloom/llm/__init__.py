"""Text corpus preparation for language models: archives, filters, deduplication, mixing, packing and search.

Documents are rows with an integer `doc_id` and a `text`. Unless its docstring says otherwise, an operator

- returns one row per input row, including duplicates, and no rows for an empty table;
- treats null text as an empty string and never truncates text;
- passes extra columns through, except that an output column replaces an input column of the same name.

Intermediate results are written to the session's `spark.checkpoint.dir`, so a lost executor only costs a
recomputation. Nothing else in the library imports this subpackage.
"""

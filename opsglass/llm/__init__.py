"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Reporting operators
return `doc_id` plus their result columns. Filtering operators preserve the input columns, regardless
of their names. Nothing else in the library depends on this package.
"""

"""Text preprocessing for language-model training: cleaning, deduplication, scoring, mixing, tokenization and search.

Operators take a DataFrame of documents with a `text` column and, where documented, `doc_id` and `source` columns.
Operators that add columns to the documents preserve every row and all other columns, regardless of name. An input
column with the same name as an output column is overwritten.
"""

"""Operators for training-data pipelines: quality rules, deduplication, privacy, scoring, mixing, tokens.

Each operator takes DataFrames and column names and returns a DataFrame; ``queries`` applies them to
whole tables. Rules shared by all operators:

- a null text counts as an empty text; nulls in other columns pass through untouched;
- a document is its row: repeated rows are kept and get equal results;
- results are keyed by the id column or added as one struct column whose name is chosen so that it
  never clashes with a column of the input;
- empty tables give empty results.
"""

"""Operators that turn raw web archives and documents into language-model training data.

Each module holds one operator; ``tally.llm.jobs`` runs them over a folder of
tables.  Nothing else in ``tally`` imports this package.
"""

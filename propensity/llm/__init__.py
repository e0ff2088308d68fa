"""Text corpus preparation for language-model training.

The operators take DataFrames and column names; :mod:`propensity.llm.jobs` binds them to tables.
A column added by an operator overwrites any input column of that name; others are unchanged.
"""

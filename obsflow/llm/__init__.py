"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator that takes DataFrames and returns DataFrames or
written files; ``jobs`` applies them to the tables of a data folder.
"""

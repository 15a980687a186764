"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator as plain functions from DataFrame to DataFrame; ``queries`` applies
them to the tables of a folder. Shared text primitives are in ``text``.
"""

"""Preparing text collections for language-model training.

Each module holds one operator as plain functions on DataFrames; ``queries``
applies them to the stored tables.
"""

"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface on DataFrames;
``larder.llm.jobs`` applies them to the tables of a folder.
"""

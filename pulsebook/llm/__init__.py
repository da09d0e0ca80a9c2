"""Operators that turn a crawl of documents and web pages into language-model training data.

Every operator takes DataFrames and column names, reads whole tables and whole texts, and keeps
the other columns of its input. ``queries`` applies each one to the tables of a data folder.
"""

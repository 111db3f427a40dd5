"""Preparation of text, page and vector corpora for training language models.

Every operator takes DataFrames and returns DataFrames; none needs the rest of
the corpus in one task or on the driver.  ``queries`` applies each operator to
the tables of a source folder.
"""

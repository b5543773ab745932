"""Corpus operators for language-model training data.

Every operator takes and returns Spark DataFrames and works on whole tables;
``queries`` holds thin functions of (spark, folder) that apply them.
"""

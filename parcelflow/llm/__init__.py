"""Jobs that prepare text corpora for language-model training.

Each module holds one operator: a function (or a small class) that takes and
returns DataFrames, and a thin job function of ``(spark, folder)`` that applies it
to the tables of a folder.
"""

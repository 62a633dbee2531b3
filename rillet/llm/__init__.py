"""Preparing text corpora for language-model training: labelling, filtering, de-duplication,
mixing, counting, scoring, formatting and packing.

Every module holds one operator that takes and returns DataFrames, and where a job over a
folder of tables makes sense, a function of ``(spark, tables_folder)`` that runs it.
"""

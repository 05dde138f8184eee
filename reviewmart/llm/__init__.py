"""Preparation of text corpora for training language models.

Each module is one operator over a documents table: it takes DataFrames and
returns DataFrames, with Spark dealing out the work and numpy or Arrow doing
the inner loops of a task. ``jobs`` holds the ready-made reports over a
folder of tables.
"""

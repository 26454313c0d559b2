"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns one; none needs the rest of a corpus in one task
or on the driver. Operators that read text in Python do it on Arrow batches, a bounded number
of bytes at a time (``words.py``), and intermediate tables go to the session's shared
checkpoint folder (``tables.py``), so a lost executor costs only its own tasks.
"""

"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with a key column and a ``text`` column and works
on whole texts. Python code runs only inside Spark tasks, on Arrow batches; Spark
partitions, shuffles and joins the work.
"""

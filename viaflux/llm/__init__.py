"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Text work that SQL cannot express runs in Arrow batches
inside tasks; Spark partitions, shuffles and joins everything else.
"""

"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator with a general interface and the job that
applies it to the tables of a data folder.
"""

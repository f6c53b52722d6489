"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame functions with parameters, and the job that
applies it to a folder of corpus tables. Work inside tasks runs on Arrow batches.
"""

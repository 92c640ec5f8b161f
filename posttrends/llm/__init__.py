"""Jobs that turn crawled pages and documents into training data.

Each module holds one operator with its own general interface and the job
that applies it to the stored tables. Functions that run in Python workers
import this package there, so on a cluster ship it with ``--py-files``.
"""

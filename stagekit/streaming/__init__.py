"""Structured Streaming versions of the order-line jobs.

Each job reads order lines as a file stream, keeps its progress and state in a checkpoint
folder, and writes every micro-batch to its own epoch folder with ``overwrite``, so a batch
replayed after a failure replaces its earlier attempt instead of adding to it.
"""

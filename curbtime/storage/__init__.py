"""Parquet tables on shared storage whose contents are replaced atomically.

Data is always written to a new directory and then committed with a small manifest file. Nothing is
overwritten, so a crash or executor loss can leave orphan files but never a partially written table.
"""

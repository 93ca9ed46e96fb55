"""Structured Streaming jobs over landed files.

Every job reads a folder of files as a stream, processes the files present
when it starts (``availableNow``) in micro-batches of a few files, and keeps
its progress in a checkpoint folder: the source log records which files are
done and the sink commits each batch once, so a stop after any batch and a
restart neither lose nor repeat files, and a rerun with no new file adds
nothing.
"""

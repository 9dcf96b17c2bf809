"""Structured Streaming jobs: files are processed as they land.

Each job reads one or more stage folders as a file stream with a declared
schema, keeps its progress in a checkpoint folder so a restart neither loses
nor repeats a file, and writes through ``foreachBatch`` with writes that a
replayed batch simply repeats.
"""

"""Structured Streaming jobs that incrementally update output tables as listings arrive.

Each job processes all available data and returns its stored result. When rerun with the same
``output_dir``, it resumes from its checkpoint and reads only new files.
"""

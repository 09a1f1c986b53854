"""Structured Streaming jobs.

Each `start_...` function takes a stream and a directory, writes its output and checkpoint to that
directory, and returns the running query. Restarting with the same directory resumes the query without
losing or duplicating rows. The matching `read_...` function returns the current results.
"""

"""Streaming jobs. Each processes all available input and returns its stored result.

Rerunning a job with the same ``output_dir`` resumes it: only files added since the last run are
read, and an interrupted micro-batch is replayed without double counting.
"""

"""Batch jobs that read input paths, write to an output directory and return a scan of the output.

Jobs that parse raw lines quarantine invalid ones with a reason. With ``strict`` they raise
``InvalidLineError`` instead, before anything is written.
"""

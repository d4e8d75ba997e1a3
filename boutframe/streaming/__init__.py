"""Streaming jobs that incrementally update a stored table as input files arrive.

Each run processes all available input and then stops; the next run with the same ``output_dir`` resumes from the
checkpoint. ``files_per_batch`` limits the micro-batch size. No job sets a watermark, because late-arriving cards and
listings must be processed even if they are years late.
"""

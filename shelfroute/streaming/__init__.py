"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the available files and returns the current state of its table; see
:class:`~shelfroute.streaming.runner.StreamOptions` for other triggers. Rerunning with the same
``output_dir`` resumes where the job stopped. No watermark is set, so late data is never dropped.
"""

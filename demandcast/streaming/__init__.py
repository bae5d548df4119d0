"""Structured Streaming jobs that incrementally update tables as sales arrive.

Any sale may restate any month, so the jobs use no watermark and never drop late data. Each job processes the
available files and stops, or keeps running with the trigger interval given by ``every``. When restarted with the same
output folder, it resumes from its checkpoint without losing or duplicating rows.
"""

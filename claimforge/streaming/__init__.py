"""Structured Streaming jobs that update tables incrementally as raw files arrive.

Claim lines can arrive years late and must not be dropped, so no job sets a watermark. Each job stores its
checkpoint in its output directory, and restarting with that directory resumes without data loss or duplicates.
"""

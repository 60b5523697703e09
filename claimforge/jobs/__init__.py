"""Batch entry points. Each takes a session and paths, writes its outputs and can safely be run again."""

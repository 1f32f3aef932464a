"""Structured Streaming jobs that incrementally update stored tables.

Each job keeps its offsets, state and results under one output folder, so restarting it with the same folder
resumes processing. Each job's companion query function runs it on the landed tables and returns the stored result.
"""

"""Structured Streaming jobs that incrementally update output tables as readings arrive.

Readings can arrive weeks late and must not be dropped, so no job uses a watermark. Each job stores
its checkpoint in its output directory and resumes from it on restart.
"""

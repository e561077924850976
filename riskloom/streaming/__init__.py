"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job stores its checkpoint and table under one output directory. When restarted on that directory, it resumes
with exactly-once semantics. No watermarks are used: rows can arrive weeks late and must still be processed.
"""

"""Structured Streaming jobs that update tables incrementally as files and messages arrive.

Their results do not depend on arrival order, batching or restarts. Messages can arrive days late
and must still be processed, so the jobs use no watermark.
"""

"""Structured Streaming jobs. Each maintains tables under ``out_dir`` and returns the main one.

Rerunning a job with the same ``out_dir`` resumes it. The input logs have at-least-once delivery
and rows can arrive weeks late, so no job sets a watermark or drops late data.
"""

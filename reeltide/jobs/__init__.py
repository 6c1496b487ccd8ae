"""Batch jobs that read from source paths and write to target paths.

Each job is idempotent and returns its output as read back from storage. The exception is message
publishing, which is only idempotent with a tag and a file-based topic.
"""

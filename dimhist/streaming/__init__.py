"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive arbitrarily late, so no watermark could safely evict state. These jobs therefore
keep state in tables rather than executor memory, where its size is limited only by storage.
"""

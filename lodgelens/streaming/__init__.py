"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

No job uses a watermark, because reviews can arrive months late and must still be counted.
"""

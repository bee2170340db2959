"""Streaming jobs that incrementally update stored tables as sales reports and requests arrive."""

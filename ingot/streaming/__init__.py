"""Structured Streaming versions of the pipelines. They share their cleaning functions with the batch loads.

No stream uses a watermark: late-arriving lines always count toward their own month, and duplicates are dropped
no matter how long after the original they arrive.
"""

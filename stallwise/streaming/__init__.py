"""Structured Streaming jobs over the hourly loads and daily traffic.

Loads can arrive days late and out of order, so these jobs use no watermark to avoid dropping data.
Each micro-batch is merged into a stored table, and the result is independent of arrival order.
"""

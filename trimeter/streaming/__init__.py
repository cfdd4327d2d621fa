"""Result tables maintained incrementally with Structured Streaming.

None of them uses a watermark, so late data is never dropped. Results are independent of arrival order,
batch boundaries and restarts.
"""

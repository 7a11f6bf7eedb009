"""Tables maintained incrementally with Structured Streaming.

Orders can arrive weeks late and changes can arrive out of order, so the streams use no watermarks and
never drop late data. Final results are independent of arrival order, micro-batch boundaries and restarts.
"""

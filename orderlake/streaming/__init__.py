"""Structured Streaming jobs that consume the order topic.

No job sets a watermark, because late orders must never be dropped. Each job can be stopped at any
point and restarted from its checkpoint, and results do not depend on micro-batch boundaries.
"""

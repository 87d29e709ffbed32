"""Streaming jobs that update results incrementally as reviews and catalogue dumps arrive.

Each job takes a streaming DataFrame and an output directory for its results and checkpoint. Restarting with the same
directory resumes from the checkpoint. Writes are keyed by batch ID, so replaying a batch after a failure is
idempotent. Results do not depend on batch size or arrival order.
"""

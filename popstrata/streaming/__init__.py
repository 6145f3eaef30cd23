"""Streaming jobs that incrementally update the lake's layers.

Each ``stream_*`` job processes all available input and then returns its stored result. Rerunning
it with the same ``root`` resumes from its checkpoint. The underlying functions accept any
streaming DataFrame and a trigger, so they can also run continuously.

Corrections must be applied however late they arrive, which rules out a watermark, so Spark's state
store would grow without bound. State is kept in tables instead, and each micro-batch reads only
the keys or dates it affects. Batches are idempotent, so replaying one after a crash is safe.
"""

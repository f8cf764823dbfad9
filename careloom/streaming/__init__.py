"""Streaming jobs that incrementally update tables and models as files arrive.

Clinical records can arrive years late, so no stream sets a watermark. Every sink is keyed by batch
ID, which keeps writes idempotent when Spark replays a micro-batch after a restart.
"""

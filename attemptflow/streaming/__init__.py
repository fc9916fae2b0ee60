"""Structured Streaming jobs: landed responses and raw rows read as streams.

Each job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with partition-replacing writes, so replaying a micro-batch
after a failure rewrites the same rows instead of adding them again.
"""

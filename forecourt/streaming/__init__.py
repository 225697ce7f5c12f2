"""Streaming jobs that incrementally update results as sales, listings and requests arrive.

Each job takes a `Tables` with one or two streaming tables and a `Target`, and returns a stream
writer for `runtime.start`. No job sets a watermark: data may arrive weeks late and must still count.

Micro-batch cost is roughly proportional to batch size. Static lookup data is bucketed by key once
per query start, and each batch reads and rewrites only the buckets containing its keys.
"""

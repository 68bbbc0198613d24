"""Continuous forms of the stateful operators (Structured Streaming).

Every function here takes a streaming DataFrame (or a path to read as one),
a sink folder and a checkpoint folder, starts one streaming query and returns
it.  Offsets and operator state live in the checkpoint, so stopping a query
and starting it again with the same checkpoint resumes without loss or
repeats.  Sinks that are written from ``foreachBatch`` write each micro-batch
to its own ``batch=<id>`` folder and overwrite it on replay, which makes them
idempotent.
"""

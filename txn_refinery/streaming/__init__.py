"""Structured Streaming jobs over a landing folder of JSON batch files.

Files are picked up oldest modification time first; the source's checkpoint makes each file
count once across stops and restarts. Jobs that write with ``foreachBatch`` overwrite one
partition per micro-batch id, so a replayed batch replaces its own output instead of adding
to it.
"""

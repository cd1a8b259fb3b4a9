"""Structured Streaming jobs over the incident and waiver-request streams.

No job uses a watermark: the contract of every stream is that late rows are
never dropped, so state is keyed by values that stay bounded (hours x zones x
statuses, cameras, incidents) or kept compact per key (outage sessions).
Sinks are written per micro-batch with dynamic partition overwrite keyed by
the batch id, so a batch replayed after a restart replaces its own output.
"""

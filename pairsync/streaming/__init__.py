"""Structured Streaming jobs that incrementally update warehouse tables as input files arrive.

Late data is never dropped, so no job uses an event-time watermark. State that must be retained indefinitely lives in
warehouse tables, to which each micro-batch writes only the changed rows. Spark's state store holds only small
per-key values.
"""

"""Structured Streaming versions of the load and bar-maintenance jobs.

Deliveries land as Parquet files in a folder; each stream reads them with the
file source, keeps its progress in a checkpoint folder, and writes every
micro-batch into its own ``batch_id=<n>`` folder. A batch that is replayed
after a stop overwrites its own folder, so output is exactly once. Tables
that are upserted (per-symbol summary, current bars) are resolved on read
from these batch folders.
"""

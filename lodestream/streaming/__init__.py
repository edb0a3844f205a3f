"""Structured Streaming: sources, the micro-batch runner, sinks and ingest routes.

Every stream job takes its checkpoint folder as a parameter; with it, file and table
sinks are exactly-once and a restarted job resumes where it stopped. Outputs written
from ``foreachBatch`` go to one folder per batch id, replaced on replay, so they are
idempotent as well, and SQL appends are noted in a ledger table.
"""

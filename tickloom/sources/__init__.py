"""Readers and writers for partitioned tables, trade archives, ledgers and model checkpoints."""

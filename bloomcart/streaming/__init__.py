"""Structured Streaming jobs: checkout intake, payment reconciliation, order status state and
request-rate flags. Each writes through ``foreachBatch`` into folders keyed by batch id, each
written once, so a replayed batch never appends twice."""

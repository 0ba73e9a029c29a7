"""Structured Streaming jobs that keep warehouse tables up to date.

The jobs accept arbitrarily late data, and Spark replays the uncommitted micro-batch after a restart. Each batch
handler is therefore idempotent, and the final tables do not depend on how the input is batched or ordered.
"""

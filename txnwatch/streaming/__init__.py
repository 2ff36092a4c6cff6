"""Structured Streaming jobs: the metrics, risk and blocking jobs over the
transaction stream, the per-transaction risk history, store monitors and the live
blocked feed. Each job takes its source folder, an output folder and a checkpoint
folder; with ``once=True`` it processes what is available and stops."""

"""Structured Streaming jobs. Each reads landed files with an explicit schema, keeps its
progress in a checkpoint folder, and can be stopped and restarted without loss or
double counting; ``run_available`` processes whatever has landed and stops."""

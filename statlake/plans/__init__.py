"""Runnable jobs. Each ``run_*`` function takes a session and the folder holding the
landed tables (``<base>/<table>.parquet``) and returns the job's result as a DataFrame."""

"""Named jobs.  Each takes a session and the folder holding the input
tables (``<data_dir>/<table>.parquet``) and returns a DataFrame."""

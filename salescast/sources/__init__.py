"""I/O for input directories, CSV files, submissions, persisted tables and temporary storage."""

"""Runnable jobs.  Each job takes a session and the folder holding the input
tables, reads what it needs, writes its output tables (where it has any) and
returns its result as a DataFrame."""

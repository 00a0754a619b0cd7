"""Ready-to-run jobs: each takes a session and a folder of Parquet tables and returns a frame.

They bind the operators to the landing, export, history and audit tables by name and
pass the load's parameters.  Jobs that write warehouse tables take the table names as
parameters; the caller owns the databases.
"""

"""Jobs over a folder of input tables.

Each job takes a session and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame. Jobs that write (sinks, stores)
take their output folder as an argument; when called without one they
write under the session's checkpoint folder.
"""

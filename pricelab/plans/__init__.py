"""Jobs: each function takes a session and the folder holding the input
tables, runs one end-to-end computation and returns its result DataFrame.
Jobs that own a table also write it under ``pricelab.session.tables_dir``."""

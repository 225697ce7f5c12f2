"""Runnable batch jobs.

Each job takes a session and a source folder, wires readers, operators and writers together and
returns its result as a DataFrame. Jobs that write also take a `target` folder; without one they
write to a new folder under `spark.checkpoint.dir`.

Each job module has a companion `_sql` module with equivalent DuckDB reference queries. The tests
compare the results of the two.
"""

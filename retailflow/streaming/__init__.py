"""Restartable Structured Streaming runners for the jobs.

Each runner reads a topic folder as a stream with a declared schema, applies
the same DataFrame job the batch queries use, and appends to an output folder
through the exactly-once file sink.  With ``available_now=True`` (the
default) a run processes everything present and stops; running it again with
the same checkpoint resumes after the last committed micro-batch, so a
stopped job never loses or repeats rows.
"""

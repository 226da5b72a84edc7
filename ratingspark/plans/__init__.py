"""Batch jobs.

Each job takes a session and a ``source`` of input tables, and returns its result as a DataFrame.
Jobs that persist tables also take ``out_dir``. It defaults to a new directory under
``spark.checkpoint.dir``; pass the same directory again to resume or to apply the next batch.

Where a job can be expressed in plain SQL, ``sql/<job>.sql`` does so, and the tests compare the two.
"""

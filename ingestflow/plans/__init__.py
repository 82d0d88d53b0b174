"""Jobs: each takes DataFrames (and folders to write to) and returns a DataFrame.

The ``*_job(spark, root)`` functions read the landing-zone tables stored
under ``root`` and run the job over all of them.
"""

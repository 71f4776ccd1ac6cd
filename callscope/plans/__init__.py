"""Jobs: each reads stored tables under a root folder, runs operators and returns a DataFrame.

Every job has the signature ``job(spark, root, **parameters)``; parameters have
the defaults described in the job's docstring.  Jobs that write take an
``out_root`` (default: a fresh folder under the session's checkpoint folder).
"""

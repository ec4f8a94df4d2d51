"""Batch jobs. Each takes a session and a folder of tables and returns a DataFrame.

Jobs that change state also take ``out_dir``, the folder of a versioned store. They read the
service's tables from its newest version, or from the input folder while it has none, and commit
all their changes and requests as one new version. Run again for the same ``now``, such a job
changes nothing and returns what it decided before.
"""

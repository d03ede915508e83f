"""Prebuilt jobs that run on a directory of input tables.

Every job takes ``(spark, inputs)`` and returns its report as a DataFrame. Where supported, these
optional arguments have the same meaning in all jobs:

- ``output``: the directory for the job's output tables. Rerunning a job with the same directory
  resumes from the stored state. Defaults to a new directory under
  ``spark.checkpoint.dir``.
- ``web``: the HTTP client. Defaults to replaying the recorded responses in the inputs, so that no
  request leaves the cluster by accident; pass ``LiveWeb()`` to reach real servers.
- ``**settings``: any fields of ``FetchOptions``, such as ``timeout=5``.
"""

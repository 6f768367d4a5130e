"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Each job takes ``(spark, data_dir, out_dir)``, processes all available input and returns its result
table. Rerunning with the same ``out_dir`` resumes from the checkpoint. Given a trigger ``interval``
such as '5 minutes', it keeps running. Rows can arrive months late, so no watermark is used.
"""

"""Structured Streaming jobs.

A job is a function that starts its streams on a `StreamRunner` and returns its output. The runner
decides whether they process the backlog and stop, or keep running. The predefined queries take
`(spark, data_dir)`, replay the stored tables through the jobs and return the final result.
"""

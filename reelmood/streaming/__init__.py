"""Structured Streaming jobs.

Each job function returns an unstarted ``StreamJob``. Pass it to ``runner.start`` to run it
continuously, or to ``runner.drain`` to process the available input and stop. Both resume from the job's
checkpoint.
"""

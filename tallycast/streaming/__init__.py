"""Structured Streaming jobs.

Each ``maintain_*`` function takes a streaming DataFrame and returns a writer that is ready to
start, so the caller chooses the source and the trigger.

``bulletins``, ``triage`` and ``silence`` enforce deadlines with a watermark on arrival time. The
other jobs accept arbitrarily late data and attribute each report to its report date.
"""

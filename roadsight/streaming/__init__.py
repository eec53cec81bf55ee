"""Structured Streaming versions of the integration jobs.

Yearly counter files and accident releases arrive as files in a landing
folder.  A stream keeps its progress in one folder and resumes there after a stop.  Counter tables also keep the raw lines they have taken in, in the same
commit as the rows made from them: however a file is split into batches, and
whatever is read again after a restart, each line counts once.
"""

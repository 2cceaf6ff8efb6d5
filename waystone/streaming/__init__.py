"""Structured Streaming jobs that update tables incrementally as feed files arrive.

Each job takes a stream and a location, processes all available files, and returns its output table.
The location holds both the job's checkpoint and its tables, so a later call resumes with the unprocessed
files. No job uses a watermark: late rows are never dropped, and results do not depend on how rows are
split into files or on the order in which the files arrive.

A job that starts from an existing seed table writes a sorted copy to its own location once. After that, each
micro-batch reads only the parts of the table that it affects.
"""

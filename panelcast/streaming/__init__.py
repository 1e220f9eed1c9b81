"""Streaming jobs that incrementally update tables as files arrive.

Each job processes the new files in the data folder, commits, and returns the table. Rerunning it
with the same ``output_dir``, on a schedule or after a failure, resumes from its checkpoint.

Late rows must never be dropped, so watermarks cannot be used to bound a state store. Job state is
kept in partitioned tables instead. A micro-batch reads only the affected partitions, writes only
the affected keys, and commits under its batch ID, which makes replays idempotent.
"""

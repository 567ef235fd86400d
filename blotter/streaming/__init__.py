"""Streaming jobs that incrementally update a stored table as files arrive.

Each job monitors its source directories under the data directory. By default it processes all available files,
stops, and returns its table; when restarted with the same output directory, it resumes exactly where it left off.
If `every` is set, for example to "30 seconds", it keeps running and polls for new files at that trigger interval.

No job sets a watermark, because reports can arrive years late and must still be counted. State is therefore never
evicted, so it is kept small per key and stored on disk where it grows with the data.
"""

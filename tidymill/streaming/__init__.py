"""Streaming jobs that incrementally update a stored result as files arrive.

Each job produces the same rows as its batch counterpart, regardless of arrival order, batch size
or restarts. Late rows are never dropped, so no job uses a watermark.
"""

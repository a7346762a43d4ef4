"""Structured Streaming jobs that keep the quotes, dividends and change-profile
tables current from feeds read in delivery order.

Every job writes through ``foreachBatch`` with an idempotent upsert, and the
stream's checkpoint records which input files are done: a restart resumes
where it stopped, and a micro-batch replayed after a failure changes nothing.
No watermark is used, because no delivery is too late to count.
"""

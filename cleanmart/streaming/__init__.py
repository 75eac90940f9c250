"""Structured Streaming jobs over the upload and update feeds.

Each job processes the data that has arrived since its last run and then stops, so it can be
scheduled as often as needed. Its checkpoint is stored in the warehouse alongside its tables.

Corrections and duplicates can arrive arbitrarily late, so no watermark could safely evict
streaming state. The jobs persist their state in tables instead, which support partition pruning
by month or day and can be queried like any other table.
"""

"""Order book reconstruction from an incremental level-2 feed.

Updates are applied per market, ordered by ``timestamp`` and ``update_id``. Each sets the amount at its side and price;
an amount of 0 deletes the level. A snapshot row first clears all levels last updated at earlier timestamps.
"""

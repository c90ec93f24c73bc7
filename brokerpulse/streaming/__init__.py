"""Tables updated incrementally from the quote, premium and proposal feeds.

Records can arrive weeks late and none may be dropped, so no watermark could safely evict a key,
and a state store would grow into a second copy of each table. The stored tables serve as the state
instead: each micro-batch is merged with the stored rows for its keys, and only those are rewritten.
"""

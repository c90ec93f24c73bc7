"""Management reports on premium, renewals and quoting.

Facts are aggregated per broker before the hierarchy join to avoid skew from high-volume brokers.
"""

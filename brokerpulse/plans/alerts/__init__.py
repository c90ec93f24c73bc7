"""Alerts for sales staff, mainly about well-rated broker groups that have stopped quoting.

``schedule`` selects the recipients, ``activity`` finds the inactive groups, and ``messages``
populates the template variables. Outbox consumers handle rendering and delivery.
"""

"""Business logic as DataFrame transformations, organized by subject area.

Each subject area's ``queries`` module binds its plans to an input folder, and its ``sql`` folder
contains the equivalent plain SQL used by the tests.
"""

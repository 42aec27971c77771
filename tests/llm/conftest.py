"""Disable the Hypothesis deadline, since a test's first call may import large libraries."""

from hypothesis import settings

settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")

"""Analyses implemented as DataFrame transformations.

``flights`` arguments are raw rows: an analysis that needs clean flights cleans them itself.
``airports`` arguments are the result of ``clean_airports``; an analysis that takes the uncleaned
table calls it ``raw_airports``.
"""

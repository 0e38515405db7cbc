"""Models that predict the types, stats and moves missing from storage, and cluster creatures by stat profile.

The jobs hold out part of the known data and predict it too, so that each run can be evaluated.
"""

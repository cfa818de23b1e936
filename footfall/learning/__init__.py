"""Machine learning jobs that derive audiences and forecasts from events instead of fixed rules.

Each job writes its results and an evaluation report under the given ``folder``.
"""

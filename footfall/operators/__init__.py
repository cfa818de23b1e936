"""DataFrame transformations.

Unless stated otherwise, ``events`` must contain only valid events, with a user, event type and
timestamp (see :func:`footfall.operators.events.filter_valid_events`). Events are not deduplicated.
"""

"""Read-only analyses.

Each module defines DataFrame transformations, followed by queries that run them on a directory of landed
tables. A ``telemetry`` or ``processes`` argument holds validated rows that have not been deduplicated, as
returned by :mod:`fleetpulse.operators.normalize`.
"""

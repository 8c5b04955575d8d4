"""Structured Streaming jobs.

Each ``start_*`` function returns its running query. An ``interval`` such as ``"10 seconds"``
sets a processing-time trigger; without one, the query processes all available input and stops.
Restarting with the same output resumes from the checkpoint. No job uses a watermark, so late
data is never dropped and the final result does not depend on arrival order.
"""

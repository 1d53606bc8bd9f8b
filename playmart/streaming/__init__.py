"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

Late events are never dropped, so none of the jobs sets a watermark. State still stays small: it is
either an aggregate per hour, chart entry or user, or it is kept in the target table itself.
"""

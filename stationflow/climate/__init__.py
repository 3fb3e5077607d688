"""Temperature products built on the daily table.

The daily table has at most one row per station and day. The size of a per-station window or array is therefore
bounded by the number of days, regardless of how many observations the station has.
"""

"""Lazy DataFrame layers that transform a carrier's raw feed into the general-liability fact table.

No layer shuffles the feed or runs an action on it, so each also accepts a streaming DataFrame.
"""

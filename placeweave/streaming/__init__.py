"""Structured Streaming jobs over place edits and the publisher's file listing.

Edits can be late, out of order or duplicated, with no known bound on lateness. The jobs therefore
use no watermark, and their results do not depend on arrival order or batching.
"""

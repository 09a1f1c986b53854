"""DataFrame-to-DataFrame transformations.

Most take *events*: the output of `clickloom.operators.events.usable_events`, or of the equivalent
function in that module for other input formats.
"""

"""DataFrame operators of the traffic, danger, road-limit and climate studies.

Every operator takes DataFrames and returns a DataFrame without triggering an
action, so operators compose into one plan that Catalyst optimises as a whole.
"""

"""partsmart: a Spark warehouse for an automotive parts marketplace.

Raw tables replicated from the marketplace's operational database are
staged (typed, tombstones dropped, loaded fully, incrementally or as a
stream), standardised and consolidated into dealer, shop and vehicle
dimensions, published as dimension, bridge and fact tables, and checked by
declared quality rules.  Every step is a DataFrame transformation.
"""

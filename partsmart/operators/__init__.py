"""operators of the partsmart warehouse."""

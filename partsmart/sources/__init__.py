"""sources of the partsmart warehouse."""

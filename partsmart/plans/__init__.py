"""plans of the partsmart warehouse."""

"""The bitmap of keys, as the operators on training text use it."""

from quire.operators.keyfilter import KeyFilter

__all__ = ["KeyFilter"]

"""Report operators: each takes a :class:`~mercato.Marketplace` and returns a lazy DataFrame."""

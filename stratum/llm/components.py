"""Connected components of a graph of links between 64-bit ids."""

from __future__ import annotations

from stratum.operators.graph import link_components as connected_components

__all__ = ["connected_components"]

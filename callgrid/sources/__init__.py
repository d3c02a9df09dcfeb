"""Readers for tables and delivered files."""

from callgrid.sources.tables import (
    DIALER_INPUTS,
    Tables,
    input_gate,
    newest_snapshot,
    require_inputs,
)

__all__ = ["DIALER_INPUTS", "Tables", "input_gate", "newest_snapshot", "require_inputs"]

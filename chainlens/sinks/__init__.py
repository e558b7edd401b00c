"""Writers for ledger tables and topics."""

__all__ = []

"""Writers: exactly-named staged files, and the bar table with its load ledger."""

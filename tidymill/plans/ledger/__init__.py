"""Profit-and-loss ledger: cleaning accounting exports, upserting them by key and exporting."""

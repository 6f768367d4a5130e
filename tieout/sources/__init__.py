"""Read ledger tables and uploaded spreadsheets into typed DataFrames."""

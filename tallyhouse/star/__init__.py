"""The star schema: seven dimensions and the sales fact table, with amounts in USD."""

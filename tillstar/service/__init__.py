"""Data processing for the stock service: accounts, the request log and posted stock items."""

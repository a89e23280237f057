"""Data quality audits of rows dropped during cleaning and issues that remain afterwards."""

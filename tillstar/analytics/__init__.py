"""Sales, customer, product and market basket reports, built from clean lines or the published star schema."""

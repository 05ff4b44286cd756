"""Load plans: the batch jobs that stage invoice lines, publish the star schema and keep it up to date."""

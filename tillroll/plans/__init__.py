"""Base datasets shared across jobs. Each business rule, such as what counts as revenue, is defined here once."""

"""DataFrame-to-DataFrame operators. None of them collects data to the driver."""

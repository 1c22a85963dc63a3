"""DataFrame -> DataFrame building blocks for the shop's reports and the log search."""

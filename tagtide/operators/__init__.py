"""DataFrame -> DataFrame building blocks.  None reads a clock, the network or
a hard-coded tag list; dates and tags are arguments."""
